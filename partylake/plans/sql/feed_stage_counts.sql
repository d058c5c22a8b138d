-- Parties, profiles, aliases, primary aliases and documents per pull (double loads counted once).
WITH pp AS (SELECT DISTINCT ON (_FixedRef, pulled_at) * FROM party_pulls),
parties AS (SELECT pulled_at, COUNT(DISTINCT _FixedRef) AS parties FROM pp GROUP BY pulled_at),
prof AS (SELECT DISTINCT ON (pulled_at, p._ID) pulled_at, p
         FROM (SELECT pulled_at, UNNEST(Profile) AS p FROM pp) WHERE p._ID IS NOT NULL),
pc AS (SELECT pulled_at, COUNT(*) AS profiles,
              SUM(COALESCE(list_sum(list_transform(p.Identity, lambda i: COALESCE(len(list_distinct(i.Alias)), 0))), 0))
                AS aliases,
              SUM(COALESCE(list_sum(list_transform(p.Identity, lambda i: COALESCE(len(list_filter(list_distinct(i.Alias),
                  lambda a: COALESCE(a._Primary, false))), 0))), 0)) AS primary_aliases
       FROM prof GROUP BY pulled_at),
docs AS (SELECT pulled_at, COUNT(*) AS documents FROM (SELECT DISTINCT * FROM id_reg_documents) GROUP BY pulled_at)
SELECT parties.pulled_at, parties.parties, CAST(COALESCE(profiles, 0) AS BIGINT) AS profiles,
       CAST(COALESCE(aliases, 0) AS BIGINT) AS aliases, CAST(COALESCE(primary_aliases, 0) AS BIGINT) AS primary_aliases,
       CAST(COALESCE(documents, 0) AS BIGINT) AS documents
FROM parties LEFT JOIN pc USING (pulled_at) LEFT JOIN docs USING (pulled_at)
