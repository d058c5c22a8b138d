-- Distinct (party type, sub-type) labels over every profile of every pull.
WITH st AS (SELECT pulled_at, UNNEST(PartySubTypeValues.PartySubType) AS e,
                   generate_subscripts(PartySubTypeValues.PartySubType, 1) AS pos FROM reference_value_sets),
sub AS (SELECT pulled_at, e._ID AS id, e._VALUE AS v, e._PartyTypeID AS pt FROM st WHERE e._ID IS NOT NULL
        QUALIFY ROW_NUMBER() OVER (PARTITION BY pulled_at, e._ID ORDER BY pos DESC) = 1),
tt AS (SELECT pulled_at, UNNEST(PartyTypeValues.PartyType) AS e,
              generate_subscripts(PartyTypeValues.PartyType, 1) AS pos FROM reference_value_sets),
typ AS (SELECT pulled_at, e._ID AS id, e._VALUE AS v FROM tt WHERE e._ID IS NOT NULL
        QUALIFY ROW_NUMBER() OVER (PARTITION BY pulled_at, e._ID ORDER BY pos DESC) = 1),
prof AS (SELECT pulled_at, p._PartySubTypeID AS s FROM (SELECT pulled_at, UNNEST(Profile) AS p FROM party_pulls))
SELECT DISTINCT COALESCE(typ.v, 'Unknown') AS party_type, COALESCE(sub.v, 'Unknown') AS party_sub_type
FROM prof LEFT JOIN sub ON sub.pulled_at = prof.pulled_at AND sub.id = prof.s
LEFT JOIN typ ON typ.pulled_at = prof.pulled_at AND typ.id = sub.pt
