-- Demand class and longest idle spell per daily series.
-- needs: current_days
WITH runs AS (
    SELECT *, creation_date - (row_number() OVER (
               PARTITION BY site_id, product_item_sku_id_encoded, sales > 0
               ORDER BY creation_date))::INT AS run
    FROM current_days
    WHERE has_sales),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY site_id, product_item_sku_id_encoded, sales > 0, run)
                  AS run_days
    FROM runs)
SELECT site_id, product_item_sku_id_encoded, count(*) AS n_days,
       count(*) FILTER (sales > 0) AS n_selling, n_days / nullif(n_selling, 0) AS mean_interval,
       var_pop(sales) FILTER (sales > 0) / avg(sales) FILTER (sales > 0) ^ 2 AS cv_squared,
       CASE WHEN n_selling = 0 THEN 'none'
            WHEN mean_interval < 1.32 THEN if(cv_squared < 0.49, 'smooth', 'erratic')
            ELSE if(cv_squared < 0.49, 'intermittent', 'lumpy') END AS demand_class,
       max(if(sales > 0, 0, run_days))::INT AS longest_idle_days
FROM sized
GROUP BY 1, 2
