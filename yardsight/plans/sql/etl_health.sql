-- Failed runs, runs touching several days, and gaps of over an hour between successes.
WITH r AS (SELECT * FROM job_runs WHERE started_at_utc <= TIMESTAMPTZ '2025-07-14 00:00:00+00'),
m AS (
    SELECT process_name, started_at_utc AS t FROM r WHERE status = 'Succeeded'
    UNION SELECT process_name, min(started_at_utc) FROM r GROUP BY process_name
    UNION SELECT process_name, TIMESTAMPTZ '2025-07-14 00:00:00+00' FROM r
),
g AS (SELECT process_name, t, lead(t) OVER (PARTITION BY process_name ORDER BY t) AS u FROM m)
SELECT process_name, 'FailedRun' AS finding, run_id, started_at_utc AS since_utc, CAST(NULL AS TIMESTAMPTZ) AS until_utc,
    affected_days, error_message FROM r WHERE status = 'Failed'
UNION ALL
SELECT process_name, 'LateData', run_id, started_at_utc, NULL, affected_days, error_message FROM r WHERE affected_days > 1
UNION ALL
SELECT process_name, 'NoSuccess', NULL, t, u, NULL, NULL FROM g WHERE u - t > INTERVAL 1 HOUR
