-- Trucks with a delivery in transit, out of all trucks that made a delivery.
SELECT count(DISTINCT truck_id) AS trucks,
    count(DISTINCT truck_id) FILTER (WHERE status = 'InTransit') AS on_delivery
FROM deliveries
