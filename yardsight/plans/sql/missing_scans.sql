-- Events that don't follow from the unit's event before them, by scan time.
WITH ev AS (
    SELECT DISTINCT event_id, item_id, event_type, from_location_id, to_location_id, scanned_at_utc FROM scan_events
),
o AS (
    SELECT *, lag(event_id) OVER w AS p_id, lag(event_type) OVER w AS p_type,
        lag(to_location_id) OVER w AS p_to, lag(scanned_at_utc) OVER w AS p_at
    FROM ev WINDOW w AS (PARTITION BY item_id ORDER BY scanned_at_utc, event_id)
)
SELECT event_id, item_id, event_type, p_id, p_to, from_location_id, p_at, scanned_at_utc
FROM o
WHERE NOT coalesce(CASE event_type
    WHEN 'Receive' THEN p_id IS NULL
    WHEN 'CheckIn' THEN p_type = 'CheckOut'
    WHEN 'Deliver' THEN p_type = 'LoadTruck'
    ELSE p_type IN ('Receive', 'CheckIn', 'Move', 'Deliver') AND from_location_id IS NOT DISTINCT FROM p_to END, false)
