-- Correlation of each series' sales with those so many periods earlier.
-- needs: current_rows
SELECT r.prediction_frequency, r.site_id, r.product_item_sku_id_encoded, lag_periods,
       count(e.sales) AS n_pairs,
       CASE WHEN count(DISTINCT e.sales) < 2
              OR count(DISTINCT r.sales) FILTER (e.has_sales) < 2 THEN NULL
            WHEN abs(corr(if(e.has_sales, r.sales, NULL), e.sales)) < 1e-9 THEN 0
            ELSE corr(if(e.has_sales, r.sales, NULL), e.sales) END AS correlation
FROM (SELECT prediction_frequency, site_id, product_item_sku_id_encoded, period_days, sales,
             if(has_sales, creation_date, NULL) AS paired_date,
             unnest(generate_series(1, if(period_days = 1, 28, 13)))::INT AS lag_periods
      FROM current_rows) r
LEFT JOIN current_rows e
  ON e.prediction_frequency = r.prediction_frequency AND e.site_id = r.site_id
 AND e.product_item_sku_id_encoded = r.product_item_sku_id_encoded
 AND e.creation_date = paired_date - lag_periods * r.period_days AND e.has_sales
GROUP BY ALL
