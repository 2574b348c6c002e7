-- The covariates of future periods at each price level.
-- needs: extended_periods AS periods, with_covariates
SELECT prediction_frequency, price_percent, site_id, product_item_sku_id_encoded, step,
       c.* EXCLUDE (variant, site_id, product_item_sku_id_encoded, sales)
FROM with_covariates c
JOIN periods USING (variant, site_id, product_item_sku_id_encoded, creation_date)
WHERE step > 0
