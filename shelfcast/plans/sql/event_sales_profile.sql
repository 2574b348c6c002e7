-- Relative sales per SKU, event and weeks until it.
-- needs: current_days
SELECT product_item_sku_id_encoded, replace(countdown, 'days_till_', '') AS event,
       days_left // 7 AS weeks_till, count(*) AS n_rows,
       if(abs(avg(sales / usual)) < 1e-9, 0, avg(sales / usual)) AS sales_index
FROM (SELECT product_item_sku_id_encoded, sales, COLUMNS('days_till_'),
             avg(sales) OVER (PARTITION BY site_id, product_item_sku_id_encoded) AS usual
      FROM current_days
      WHERE has_sales)
UNPIVOT (days_left FOR countdown IN (COLUMNS('days_till_')))
WHERE usual > 0 AND days_left >= 0
GROUP BY ALL
