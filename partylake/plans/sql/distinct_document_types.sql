-- Distinct document type labels across the archive.
WITH dt AS (SELECT pulled_at, UNNEST(IDRegDocTypeValues.IDRegDocType) AS e,
                   generate_subscripts(IDRegDocTypeValues.IDRegDocType, 1) AS pos FROM reference_value_sets),
lab AS (SELECT pulled_at, e._ID AS id, e._VALUE AS v FROM dt WHERE e._ID IS NOT NULL
        QUALIFY ROW_NUMBER() OVER (PARTITION BY pulled_at, e._ID ORDER BY pos DESC) = 1)
SELECT DISTINCT COALESCE(lab.v, 'Unknown') AS document_type
FROM id_reg_documents d LEFT JOIN lab ON lab.pulled_at = d.pulled_at AND lab.id = d._IDRegDocTypeID
WHERE d._IDRegDocTypeID IS NOT NULL
