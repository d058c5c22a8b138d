-- Documents of the latest pull numbered per identity by ID, number (nulls first) and type.
WITH d AS (SELECT DISTINCT * FROM id_reg_documents WHERE pulled_at = (SELECT max(pulled_at) FROM id_reg_documents)),
n AS (SELECT _IdentityID AS identity_id, _ID AS document_id,
             CAST(ROW_NUMBER() OVER (PARTITION BY _IdentityID
                  ORDER BY _ID, IDRegistrationNo._VALUE NULLS FIRST, _IDRegDocTypeID) AS INTEGER) AS n
      FROM d)
SELECT identity_id, document_id, n, CAST(identity_id AS VARCHAR) || '_' || CAST(n AS VARCHAR) AS sequence_id FROM n
