-- Weekly forecasts shared among their days by largest remainder.
-- needs: future_forecast, future_weekly_forecast
WITH weighted AS (
    SELECT site_id, product_item_sku_id_encoded, d.creation_date, w.creation_date AS week_end,
           d.sales AS daily_sales, w.sales AS weekly_sales,
           if(sum(d.sales) OVER in_week = 0, 1, d.sales) AS weight,
           if(sum(d.sales) OVER in_week = 0, 7, sum(d.sales) OVER in_week) AS total
    FROM future_forecast d
    JOIN future_weekly_forecast w USING (site_id, product_item_sku_id_encoded)
    WHERE w.creation_date - d.creation_date BETWEEN 0 AND 6
    WINDOW in_week AS (PARTITION BY site_id, product_item_sku_id_encoded, w.creation_date)
    QUALIFY count(*) OVER in_week = 7)
SELECT * EXCLUDE (weight, total),
       (weekly_sales * weight // total
        + (row_number() OVER (in_week ORDER BY weekly_sales * weight % total DESC, creation_date)
           <= weekly_sales - sum(weekly_sales * weight // total) OVER in_week)::INT)::BIGINT
           AS sales
FROM weighted
WINDOW in_week AS (PARTITION BY site_id, product_item_sku_id_encoded, week_end)
