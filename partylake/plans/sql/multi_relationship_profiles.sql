-- Profiles with more than one outgoing plus incoming relationship in the latest pull.
WITH r AS (SELECT DISTINCT _ID, _FromProfileID, _ToProfileID FROM profile_relationships
           WHERE pulled_at = (SELECT max(pulled_at) FROM profile_relationships)),
e AS (SELECT _FromProfileID AS profile_id, _ID, 'out' AS dir FROM r
      UNION ALL SELECT _ToProfileID, _ID, 'in' FROM r)
SELECT profile_id, COUNT(DISTINCT CASE WHEN dir = 'out' THEN _ID END) AS outgoing,
       COUNT(DISTINCT CASE WHEN dir = 'in' THEN _ID END) AS incoming
FROM e GROUP BY profile_id HAVING outgoing + incoming > 1
