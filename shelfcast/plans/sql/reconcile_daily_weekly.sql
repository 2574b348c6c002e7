-- Weeks on whose sales the two collections disagree.
-- needs: current_rows
SELECT *, CASE WHEN daily_sales IS NULL THEN 'missing_daily'
               WHEN weekly_sales IS NULL THEN 'missing_weekly'
               WHEN abs(daily_sales - weekly_sales) > 1e-6 THEN 'differs' END AS issue
FROM (SELECT site_id, product_item_sku_id_encoded,
             date_trunc('week', creation_date)::DATE + 6 AS week_end,
             sum(sales) FILTER (prediction_frequency = 'D') AS daily_sales,
             sum(sales) FILTER (prediction_frequency = 'W') AS weekly_sales,
             count_if(prediction_frequency = 'D')::INT AS n_days
      FROM current_rows
      WHERE has_sales
      GROUP BY ALL)
WHERE issue IS NOT NULL
