-- Forecasts with bands from the deciles of training residuals.
-- needs: forecast_series, one_step_predictions
SELECT prediction_frequency, site_id, product_item_sku_id_encoded, step, creation_date, sales,
       if(n > 0, greatest(round_even(prediction + ranked[ceil(n / 10)::INT], 0), 0), NULL)::BIGINT
           AS sales_low,
       if(n > 0, greatest(round_even(prediction + ranked[n - n // 10], 0), 0), NULL)::BIGINT
           AS sales_high,
       coalesce(n, 0) AS n_residuals
FROM forecast_series
LEFT JOIN (SELECT prediction_frequency, site_id, product_item_sku_id_encoded, count(*) AS n,
                  list(residual ORDER BY residual) AS ranked
           FROM one_step_predictions
           WHERE NOT is_holdout
           GROUP BY ALL) USING (prediction_frequency, site_id, product_item_sku_id_encoded)
