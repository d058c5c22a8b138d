-- Profiles of the latest pull with feature versions carrying details, and how many such versions.
WITH latest AS (SELECT max(pulled_at) AS t FROM party_pulls),
prof AS (SELECT DISTINCT ON (p._ID) p FROM (SELECT UNNEST(Profile) AS p FROM party_pulls
         WHERE pulled_at = (SELECT t FROM latest)) WHERE p._ID IS NOT NULL),
f AS (SELECT p._ID AS profile_id, UNNEST(p.Feature) AS f FROM prof),
v AS (SELECT profile_id, UNNEST(f.FeatureVersion) AS v FROM f)
SELECT profile_id, COUNT(DISTINCT v._ID) AS versions_with_details
FROM v WHERE len(v.VersionDetail) > 0 GROUP BY profile_id
