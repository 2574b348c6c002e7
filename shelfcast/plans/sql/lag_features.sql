-- Examples whose label and inputs all exist and are finite; lags are joined by date.
-- needs: current_rows
WITH lags(prediction_frequency, periods) AS (
    SELECT 'D', unnest([1, 2, 3, 4, 5, 6, 7, 14, 28]) UNION ALL SELECT 'W', unnest([1, 2, 3, 4]))
SELECT r.prediction_frequency, r.site_id, r.product_item_sku_id_encoded, r.creation_date, r.sales,
       list(e.sales ORDER BY periods) AS sales_lags,
       any_value(r.covariates) AS future_covariates,
       any_value(e.covariates) FILTER (periods = 1) AS past_covariates,
       r.is_holdout
FROM current_rows r
JOIN lags USING (prediction_frequency)
JOIN current_rows e
  ON e.prediction_frequency = r.prediction_frequency AND e.site_id = r.site_id
 AND e.product_item_sku_id_encoded = r.product_item_sku_id_encoded
 AND e.creation_date = r.creation_date - periods * r.period_days
WHERE r.has_sales AND r.has_covariates AND e.has_sales AND (periods > 1 OR e.has_covariates)
GROUP BY ALL
HAVING count(*) = if(r.prediction_frequency = 'D', 9, 4)
