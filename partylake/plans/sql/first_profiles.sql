-- The 20 smallest profile IDs of the latest pull with their reference and alias count.
WITH pp AS (SELECT DISTINCT ON (_FixedRef) * FROM party_pulls
            WHERE pulled_at = (SELECT max(pulled_at) FROM party_pulls)),
p AS (SELECT _FixedRef AS fixed_ref, UNNEST(Profile) AS p FROM pp),
d AS (SELECT DISTINCT ON (p._ID) p._ID AS profile_id, fixed_ref,
             COALESCE(list_sum(list_transform(p.Identity, lambda i: COALESCE(len(i.Alias), 0))), 0) AS alias_count
      FROM p WHERE p._ID IS NOT NULL)
SELECT profile_id, fixed_ref, CAST(alias_count AS BIGINT) AS alias_count FROM d ORDER BY profile_id LIMIT 20
