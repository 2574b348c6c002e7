-- Future forecasts against sales once every line has arrived.
-- needs: future_forecast, rollup_daily
SELECT *, sum(forecast - actual) OVER so_far AS cumulative_error,
       abs(sum(forecast - actual) OVER so_far) > 4 * avg(abs(forecast - actual)) OVER so_far
           AS is_alert
FROM (SELECT site_id, product_item_sku_id_encoded, step, creation_date, f.sales AS forecast,
             coalesce(sold.sales, 0) AS actual
      FROM future_forecast f
      LEFT JOIN (FROM rollup_daily JOIN sku_codes USING (sku_id_str)) sold
          USING (site_id, product_item_sku_id_encoded, creation_date))
WINDOW so_far AS (PARTITION BY site_id, product_item_sku_id_encoded ORDER BY step)
