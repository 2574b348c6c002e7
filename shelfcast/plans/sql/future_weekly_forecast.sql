-- The 7 weeks after each weekly series.
-- needs: planned_windows AS windows, rolled_forward
SELECT site_id, product_item_sku_id_encoded, step, origin_date + 7 * step AS creation_date,
       prediction, units AS sales
FROM rolled_forward
WHERE prediction_frequency = 'W'
