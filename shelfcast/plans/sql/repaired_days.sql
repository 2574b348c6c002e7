-- Stored daily series on a gapless grid, with lost sales and prices filled in.
-- needs: current_days
SELECT 0 AS variant, site_id, product_item_sku_id_encoded, creation_date,
       creation_date AS first_day, creation_date AS last_day, if(has_sales, s.sales, 0) AS sales,
       last_value(if(isfinite(s.base_price), s.base_price, NULL) IGNORE NULLS) OVER (
           PARTITION BY site_id, product_item_sku_id_encoded ORDER BY creation_date) AS base_price,
       CASE WHEN _id IS NULL THEN 'added'
            WHEN NOT has_sales OR isfinite(s.base_price) IS NOT true THEN 'imputed'
            WHEN n_loads > 1 THEN 'deduplicated'
            ELSE 'kept' END AS outcome
FROM (SELECT site_id, product_item_sku_id_encoded,
             unnest(generate_series(min(creation_date), max(creation_date), INTERVAL 1 DAY))::DATE
                 AS creation_date
      FROM current_days
      GROUP BY 1, 2)
LEFT JOIN current_days s USING (site_id, product_item_sku_id_encoded, creation_date)
