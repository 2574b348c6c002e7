-- The status and answer of every SKU and frequency of one site.
-- needs: series_status, series_timelines
SELECT site_id, sku_id_str, prediction_frequency, status, data
FROM series_status
JOIN sku_codes USING (product_item_sku_id_encoded)
LEFT JOIN series_timelines USING (prediction_frequency, site_id, product_item_sku_id_encoded)
WHERE site_id = 'web-central'
