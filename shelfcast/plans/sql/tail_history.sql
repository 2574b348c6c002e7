-- The last 30 training sales of each series.
-- needs: current_rows
SELECT prediction_frequency, site_id, product_item_sku_id_encoded, creation_date, sales
FROM current_rows
WHERE NOT is_holdout
QUALIFY row_number() OVER (PARTITION BY prediction_frequency, site_id, product_item_sku_id_encoded
                           ORDER BY creation_date DESC) <= 30
