-- Rows stored per bronze table and pull: distinct rows (profiles exploded for parties).
WITH stamp AS (SELECT DISTINCT pulled_at, strftime(timezone('UTC', pulled_at), '%Y-%m-%dT%H:%M:00') AS ts
               FROM party_pulls),
parties AS (SELECT DISTINCT _FixedRef, _DeltaAction, Comment, UNNEST(Profile) AS Profile, pulled_at, input_file
            FROM party_pulls),
counts AS (
  SELECT 'distinct_parties' AS entity, pulled_at, COUNT(*) AS n FROM (SELECT DISTINCT * FROM parties) GROUP BY ALL
  UNION ALL SELECT 'identities', pulled_at, COUNT(*) FROM (SELECT DISTINCT * FROM id_reg_documents) GROUP BY ALL
  UNION ALL SELECT 'locations', pulled_at, COUNT(*) FROM (SELECT DISTINCT * FROM feed_locations) GROUP BY ALL
  UNION ALL SELECT 'sanctions_entries', pulled_at, COUNT(*) FROM (SELECT DISTINCT * FROM sanctions_entries) GROUP BY ALL
  UNION ALL SELECT 'profile_relationships', pulled_at, COUNT(*) FROM (SELECT DISTINCT * FROM profile_relationships)
    GROUP BY ALL)
SELECT entity, strftime(timezone('UTC', pulled_at), '%Y-%m-%dT%H:%M:00') AS extraction_timestamp, SUM(n) AS rows
FROM counts GROUP BY ALL
