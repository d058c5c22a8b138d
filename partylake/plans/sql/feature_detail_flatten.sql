-- One row per TEXT detail of the latest pull's feature versions, with the feature type label.
WITH latest AS (SELECT max(pulled_at) AS t FROM party_pulls),
lab AS (SELECT pulled_at, kind, e._ID AS id, e._VALUE AS v FROM (
          SELECT pulled_at, 'DetailType' AS kind, UNNEST(DetailTypeValues.DetailType) AS e,
                 generate_subscripts(DetailTypeValues.DetailType, 1) AS pos FROM reference_value_sets
          UNION ALL
          SELECT pulled_at, 'FeatureType', UNNEST(FeatureTypeValues.FeatureType),
                 generate_subscripts(FeatureTypeValues.FeatureType, 1) FROM reference_value_sets)
        WHERE e._ID IS NOT NULL
        QUALIFY ROW_NUMBER() OVER (PARTITION BY pulled_at, kind, e._ID ORDER BY pos DESC) = 1),
prof AS (SELECT DISTINCT ON (p._ID) pulled_at, p FROM (SELECT pulled_at, UNNEST(Profile) AS p FROM party_pulls
         WHERE pulled_at = (SELECT t FROM latest)) WHERE p._ID IS NOT NULL),
f AS (SELECT pulled_at, p._ID AS profile_id, UNNEST(p.Feature) AS f FROM prof),
v AS (SELECT pulled_at, profile_id, f, UNNEST(f.FeatureVersion) AS v FROM f),
d AS (SELECT pulled_at, profile_id, f, v, UNNEST(v.VersionDetail) AS d,
             generate_subscripts(v.VersionDetail, 1) AS detail_index FROM v)
SELECT d.profile_id, d.f._ID AS feature_id, d.v._ID AS feature_version_id, CAST(d.detail_index AS INTEGER) AS detail_index,
       COALESCE(ft.v, 'Unknown') AS feature_type, CAST(d.d._DetailReferenceID AS VARCHAR) AS detail_reference_id,
       d.d._VALUE AS value
FROM d LEFT JOIN lab dt ON dt.pulled_at = d.pulled_at AND dt.kind = 'DetailType' AND dt.id = d.d._DetailTypeID
LEFT JOIN lab ft ON ft.pulled_at = d.pulled_at AND ft.kind = 'FeatureType' AND ft.id = d.f._FeatureTypeID
WHERE COALESCE(dt.v, 'Unknown') = 'TEXT'
