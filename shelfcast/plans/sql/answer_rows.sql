-- The entries of each answered request, one per row.
-- needs: series_timelines
SELECT request_id, prediction_frequency, site_id, sku_id_str, unnest(data, recursive := true)
FROM forecast_requests
JOIN sku_codes USING (sku_id_str)
JOIN series_timelines USING (prediction_frequency, site_id, product_item_sku_id_encoded)
