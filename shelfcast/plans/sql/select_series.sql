-- The stored rows of requested series.
-- needs: stored_rows
SELECT prediction_frequency, site_id, product_item_sku_id_encoded, _id, creation_date,
       COLUMNS('^(sales|base_price|is_holiday|is_promotion|days_till_)|_of_')
FROM stored_rows
SEMI JOIN (FROM forecast_requests JOIN sku_codes USING (sku_id_str))
    USING (prediction_frequency, site_id, product_item_sku_id_encoded)
