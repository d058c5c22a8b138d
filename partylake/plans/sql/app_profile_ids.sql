-- Application key of every profile ever listed.
SELECT DISTINCT p._ID AS profile_id, 'APP_' || md5(CAST(p._ID AS VARCHAR)) AS app_profile_id
FROM (SELECT UNNEST(Profile) AS p FROM party_pulls) WHERE p._ID IS NOT NULL
