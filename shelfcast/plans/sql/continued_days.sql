-- Stored days, without sales, followed by the gapless days that new order lines add.
-- needs: current_days, rollup_daily
WITH new_days AS (
    FROM rollup_daily
    JOIN sku_codes USING (sku_id_str)
    LEFT JOIN (SELECT site_id, product_item_sku_id_encoded, max(creation_date) AS last_date
               FROM current_days
               GROUP BY ALL) USING (site_id, product_item_sku_id_encoded)
    WHERE last_date IS NULL OR creation_date > last_date),
all_days AS (
    SELECT site_id, product_item_sku_id_encoded, creation_date, coalesce(sales, 0) AS sales,
           base_price AS price
    FROM (SELECT site_id, product_item_sku_id_encoded,
                 unnest(generate_series(coalesce(max(last_date) + 1, min(creation_date)),
                                        max(creation_date), INTERVAL 1 DAY))::DATE AS creation_date
          FROM new_days
          GROUP BY 1, 2)
    LEFT JOIN new_days USING (site_id, product_item_sku_id_encoded, creation_date)
    UNION ALL
    SELECT site_id, product_item_sku_id_encoded, creation_date, NULL,
           if(isfinite(base_price), base_price, NULL)
    FROM current_days)
SELECT *, 0 AS variant, creation_date AS first_day, creation_date AS last_day,
       if(sales IS NULL, price, last_value(price IGNORE NULLS) OVER (
           PARTITION BY site_id, product_item_sku_id_encoded ORDER BY creation_date)) AS base_price
FROM all_days
