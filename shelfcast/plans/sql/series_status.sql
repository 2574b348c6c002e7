-- Per series: whether it can be forecast from the end of training, and the window to do it from.
-- needs: stored_rows
SELECT prediction_frequency, model_name, period_days, site_id, product_item_sku_id_encoded,
       max(creation_date) FILTER (ahead = 0) AS origin_date,
       list(sales ORDER BY ahead) FILTER (ahead BETWEEN -29 AND 0) AS history,
       list(sales ORDER BY ahead) FILTER (ahead BETWEEN 1 AND horizon) AS actuals,
       list(covariates ORDER BY ahead) FILTER (ahead BETWEEN 0 AND horizon) AS covariates,
       CASE WHEN bool_or(gap != period_days OR period_days = 7 AND isodow(creation_date) != 7)
                THEN 'irregular_series'
            WHEN count_if(ahead <= 0) < any_value(longest_lag) THEN 'short_history'
            WHEN max(ahead) < any_value(horizon) THEN 'missing_covariates'
            WHEN bool_or(ahead BETWEEN -29 AND 0 AND NOT has_sales
                         OR ahead BETWEEN 0 AND horizon AND NOT has_covariates) THEN 'non_finite'
            ELSE 'ok' END AS status
FROM (SELECT *, creation_date - lag(creation_date) OVER (series ORDER BY creation_date) AS gap,
             row_number() OVER (series ORDER BY creation_date)
                 - (count(*) OVER series - count(*) OVER series // 10) AS ahead
      FROM stored_rows
      WINDOW series AS (PARTITION BY prediction_frequency, site_id, product_item_sku_id_encoded))
GROUP BY 1, 2, 3, 4, 5
