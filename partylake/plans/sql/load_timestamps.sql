-- Minute stamps and run name of every pull, in UTC.
SELECT DISTINCT pulled_at,
       strftime(timezone('UTC', pulled_at), '%Y-%m-%dT%H:%M:00') AS extraction_timestamp,
       strftime(timezone('UTC', pulled_at), '%Y-%m-%d %H:%M:00') AS updated_at,
       strftime(timezone('UTC', pulled_at), '%Y%m%dT%H%M00') AS run_id
FROM party_pulls
