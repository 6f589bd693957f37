-- The distinct updates in the seven days from each midnight.
SELECT window_start, count(*) AS updates, count(*) FILTER (change_type = 'delete') AS deletes,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_updates
FROM (
    SELECT *, changed_at::DATE - unnest(range(7))::INT AS window_start
    FROM (SELECT DISTINCT * FROM register_updates)
)
GROUP BY window_start
