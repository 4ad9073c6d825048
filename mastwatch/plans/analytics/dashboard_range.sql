-- The measurements in the dashboard's default range.
SELECT *
FROM cell_metrics
WHERE event_ts BETWEEN '2025-06-03 10:30:00+00' AND '2025-06-03 22:30:00+00'
