-- Stored covariates from the last training date through the horizon, where the dates allow one.
-- needs: stored_rows, series_status
SELECT prediction_frequency, site_id, product_item_sku_id_encoded,
       ((creation_date - origin_date) // period_days)::INT AS step, creation_date,
       COLUMNS('^(base_price|is_holiday|is_promotion|days_till_)|_of_')
FROM stored_rows
JOIN series_status USING (prediction_frequency, period_days, site_id, product_item_sku_id_encoded)
WHERE status IN ('ok', 'non_finite') AND step BETWEEN 0 AND horizon
