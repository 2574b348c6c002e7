-- Current rows, and a horizon of periods without sales after them. There is one `variant` of
-- each series per price level, in percent.
-- needs: current_rows
WITH periods AS (
    SELECT prediction_frequency, period_days, site_id, product_item_sku_id_encoded, creation_date,
           0 AS step, base_price
    FROM current_rows
    QUALIFY row_number() OVER (PARTITION BY prediction_frequency, site_id,
                               product_item_sku_id_encoded ORDER BY creation_date DESC) <= 30
    UNION ALL
    SELECT prediction_frequency, period_days, site_id, product_item_sku_id_encoded,
           last_date + step * period_days, step, base_price
    FROM (SELECT prediction_frequency, period_days, site_id, product_item_sku_id_encoded,
                 max(creation_date) AS last_date,
                 unnest(generate_series(1, max(horizon)))::INT AS step,
                 arg_max(base_price, creation_date) FILTER (isfinite(base_price)) AS base_price
          FROM current_rows
          GROUP BY 1, 2, 3, 4))
SELECT * REPLACE (if(step > 0, base_price * (price_percent / 100), base_price) AS base_price),
       prediction_frequency || price_percent AS variant, NULL AS sales,
       creation_date + 1 - period_days AS first_day, creation_date AS last_day
FROM (SELECT *, unnest([80, 90, 100, 110, 120]) AS price_percent FROM periods)
