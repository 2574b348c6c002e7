-- The forecast of every usable series.
-- needs: holdout_steps
SELECT prediction_frequency, site_id, product_item_sku_id_encoded, step, creation_date, prediction,
       units AS sales
FROM holdout_steps
