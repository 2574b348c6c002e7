-- The code and final status of each row of `requests`.
-- needs: series_status
SELECT request_id, sku_id_str, prediction_frequency, site_id, product_item_sku_id_encoded,
       CASE WHEN r.status = 'malformed' THEN r.status
            WHEN sku_id_str IS NULL OR prediction_frequency IS NULL OR site_id IS NULL
                THEN 'missing_field'
            WHEN prediction_frequency NOT IN ('D', 'W') THEN 'bad_frequency'
            WHEN product_item_sku_id_encoded IS NULL THEN 'unknown_sku'
            ELSE coalesce(s.status, 'no_series') END AS status
FROM requests r
LEFT JOIN sku_codes USING (sku_id_str)
LEFT JOIN series_status s USING (prediction_frequency, site_id, product_item_sku_id_encoded)
