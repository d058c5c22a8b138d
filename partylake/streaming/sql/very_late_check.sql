-- Events held when they arrive more than seven days after they happened.
SELECT event_id, arrival_ts,
       CASE WHEN epoch_us(arrival_ts) - epoch_us(event_ts) > CAST(7 AS BIGINT) * 86400 * 1000000 THEN 'held' ELSE 'accepted' END AS status,
       CAST(floor((epoch_us(arrival_ts) - epoch_us(event_ts)) / 1000000.0) AS BIGINT) AS lateness_seconds
FROM user_events
