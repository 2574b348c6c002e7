-- The string fields and status of each logged request. DuckDB's JSON is more lenient than the
-- standard and takes the first of a repeated name; tests of the parser cover those cases.
SELECT request_id,
       if(json_type(doc, '$.sku_id_str') = 'VARCHAR', doc ->> '$.sku_id_str', NULL) AS sku_id_str,
       if(json_type(doc, '$.prediction_frequency') = 'VARCHAR',
          doc ->> '$.prediction_frequency', NULL) AS prediction_frequency,
       if(json_type(doc, '$.site_id') = 'VARCHAR', doc ->> '$.site_id', NULL) AS site_id,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN sku_id_str IS NULL OR prediction_frequency IS NULL OR site_id IS NULL
                THEN 'missing_field'
            WHEN prediction_frequency NOT IN ('D', 'W') THEN 'bad_frequency'
            ELSE 'valid' END AS status
FROM (SELECT DISTINCT request_id, if(json_valid(body), body, NULL) AS doc FROM request_log)
