-- The 30 days after each daily series.
-- needs: planned_windows AS windows, rolled_forward
SELECT site_id, product_item_sku_id_encoded, step, origin_date + step AS creation_date, base_price,
       prediction, units AS sales
FROM rolled_forward
WHERE prediction_frequency = 'D'
