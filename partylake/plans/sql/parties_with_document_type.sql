-- Profiles of the latest pull holding passports, with how many distinct passport rows they hold.
WITH latest AS (SELECT max(pulled_at) AS t FROM party_pulls),
dt AS (SELECT pulled_at, UNNEST(IDRegDocTypeValues.IDRegDocType) AS e,
              generate_subscripts(IDRegDocTypeValues.IDRegDocType, 1) AS pos FROM reference_value_sets),
lab AS (SELECT pulled_at, e._ID AS id, e._VALUE AS v FROM dt WHERE e._ID IS NOT NULL
        QUALIFY ROW_NUMBER() OVER (PARTITION BY pulled_at, e._ID ORDER BY pos DESC) = 1),
docs AS (SELECT DISTINCT * FROM id_reg_documents WHERE pulled_at = (SELECT t FROM latest)),
passports AS (SELECT docs.*, md5(CAST(to_json(docs) AS VARCHAR)) AS k FROM docs
              LEFT JOIN lab ON lab.pulled_at = docs.pulled_at AND lab.id = docs._IDRegDocTypeID
              WHERE COALESCE(lab.v, 'Unknown') = 'Passport'),
owners AS (SELECT DISTINCT p._ID AS profile_id, UNNEST(p.Identity)._ID AS identity_id
           FROM (SELECT UNNEST(Profile) AS p FROM party_pulls WHERE pulled_at = (SELECT t FROM latest))
           WHERE p._ID IS NOT NULL)
SELECT profile_id, COUNT(DISTINCT k) AS documents
FROM passports JOIN owners ON owners.identity_id = passports._IdentityID
GROUP BY profile_id
