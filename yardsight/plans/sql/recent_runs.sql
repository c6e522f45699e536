-- The five newest runs and how long they took.
SELECT run_id, process_name, run_source, status, started_at_utc,
    epoch_us(ended_at_utc) // 1000 - epoch_us(started_at_utc) // 1000 AS duration_ms,
    rows_extracted, rows_written, affected_days, error_message
FROM job_runs ORDER BY run_id DESC LIMIT 5
