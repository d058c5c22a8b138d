-- Violations per pull, entity and check: repeats, shared keys and dangling references.
WITH pulls AS (SELECT pulled_at FROM party_pulls UNION SELECT pulled_at FROM id_reg_documents
               UNION SELECT pulled_at FROM feed_locations UNION SELECT pulled_at FROM sanctions_entries
               UNION SELECT pulled_at FROM profile_relationships),
rep AS (
  SELECT 'party_pulls' AS entity, pulled_at, COUNT(*) - COUNT(DISTINCT (_FixedRef, _DeltaAction, Comment, Profile, input_file)) AS v
    FROM party_pulls GROUP BY pulled_at
  UNION ALL SELECT 'id_reg_documents', pulled_at, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM id_reg_documents d2
    WHERE d2.pulled_at = d.pulled_at)) FROM id_reg_documents d GROUP BY pulled_at
  UNION ALL SELECT 'feed_locations', pulled_at, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM feed_locations d2
    WHERE d2.pulled_at = d.pulled_at)) FROM feed_locations d GROUP BY pulled_at
  UNION ALL SELECT 'sanctions_entries', pulled_at, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sanctions_entries d2
    WHERE d2.pulled_at = d.pulled_at)) FROM sanctions_entries d GROUP BY pulled_at
  UNION ALL SELECT 'profile_relationships', pulled_at, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT *
    FROM profile_relationships d2 WHERE d2.pulled_at = d.pulled_at)) FROM profile_relationships d GROUP BY pulled_at),
dup AS (
  SELECT 'party_pulls' AS entity, pulled_at, COUNT(*) AS v FROM (SELECT pulled_at, _FixedRef FROM
    (SELECT DISTINCT * FROM party_pulls) GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY pulled_at
  UNION ALL SELECT 'id_reg_documents', pulled_at, COUNT(*) FROM (SELECT pulled_at, _ID FROM
    (SELECT DISTINCT * FROM id_reg_documents) GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY pulled_at
  UNION ALL SELECT 'feed_locations', pulled_at, COUNT(*) FROM (SELECT pulled_at, _ID FROM
    (SELECT DISTINCT * FROM feed_locations) GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY pulled_at
  UNION ALL SELECT 'sanctions_entries', pulled_at, COUNT(*) FROM (SELECT pulled_at, _ID FROM
    (SELECT DISTINCT * FROM sanctions_entries) GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY pulled_at
  UNION ALL SELECT 'profile_relationships', pulled_at, COUNT(*) FROM (SELECT pulled_at, _ID FROM
    (SELECT DISTINCT * FROM profile_relationships) GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY pulled_at),
prof AS (SELECT pulled_at, UNNEST(Profile) AS p FROM party_pulls),
pid AS (SELECT DISTINCT pulled_at, p._ID AS ref FROM prof WHERE p._ID IS NOT NULL),
iid AS (SELECT DISTINCT pulled_at, UNNEST(p.Identity)._ID AS ref FROM prof),
lid AS (SELECT DISTINCT pulled_at, _ID AS ref FROM feed_locations),
pairs AS (SELECT DISTINCT pulled_at, vid, loc FROM (
            SELECT pulled_at, v._ID AS vid, UNNEST(v.VersionLocation)._LocationID AS loc FROM (
              SELECT pulled_at, UNNEST(f.FeatureVersion) AS v FROM (
                SELECT pulled_at, UNNEST(p.Feature) AS f FROM prof))) WHERE loc IS NOT NULL),
dang AS (
  SELECT 'id_reg_documents' AS entity, 'dangling_identity' AS check_name, pulled_at, COUNT(*) AS v
    FROM (SELECT DISTINCT * FROM id_reg_documents) d
    WHERE _IdentityID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM iid WHERE iid.pulled_at = d.pulled_at AND iid.ref = d._IdentityID)
    GROUP BY pulled_at
  UNION ALL SELECT 'party_pulls', 'dangling_location', pulled_at, COUNT(*) FROM pairs x
    WHERE NOT EXISTS (SELECT 1 FROM lid WHERE lid.pulled_at = x.pulled_at AND lid.ref = x.loc) GROUP BY pulled_at
  UNION ALL SELECT 'sanctions_entries', 'dangling_profile', pulled_at, COUNT(*) FROM (SELECT DISTINCT * FROM sanctions_entries) d
    WHERE _ProfileID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pid WHERE pid.pulled_at = d.pulled_at AND pid.ref = d._ProfileID)
    GROUP BY pulled_at
  UNION ALL SELECT 'profile_relationships', 'dangling_target', pulled_at, COUNT(*) FROM (SELECT DISTINCT * FROM profile_relationships) d
    WHERE _ToProfileID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pid WHERE pid.pulled_at = d.pulled_at AND pid.ref = d._ToProfileID)
    GROUP BY pulled_at),
grid AS (
  SELECT pulls.pulled_at, e.entity, c.check_name FROM pulls,
    (VALUES ('party_pulls'), ('id_reg_documents'), ('feed_locations'), ('sanctions_entries'), ('profile_relationships')) e(entity),
    (VALUES ('repeated_row'), ('duplicate_id')) c(check_name)
  UNION ALL SELECT pulls.pulled_at, x.entity, x.check_name FROM pulls,
    (VALUES ('id_reg_documents', 'dangling_identity'), ('party_pulls', 'dangling_location'),
            ('sanctions_entries', 'dangling_profile'), ('profile_relationships', 'dangling_target')) x(entity, check_name))
SELECT g.pulled_at, g.entity, g.check_name, CAST(COALESCE(r.v, d.v, x.v, 0) AS BIGINT) AS violations
FROM grid g
LEFT JOIN rep r ON g.check_name = 'repeated_row' AND r.entity = g.entity AND r.pulled_at = g.pulled_at
LEFT JOIN dup d ON g.check_name = 'duplicate_id' AND d.entity = g.entity AND d.pulled_at = g.pulled_at
LEFT JOIN dang x ON x.check_name = g.check_name AND x.entity = g.entity AND x.pulled_at = g.pulled_at
