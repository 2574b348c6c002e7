-- The finite windows of regular series, whole horizons before their end.
-- needs: stored_rows, check_frequency
WITH series AS (
    SELECT prediction_frequency, model_name, horizon, site_id, product_item_sku_id_encoded,
           count(*) AS n, list(creation_date ORDER BY creation_date) AS dates,
           list(if(has_sales, sales, NULL) ORDER BY creation_date) AS sold,
           list(if(has_covariates, covariates, NULL) ORDER BY creation_date) AS vectors
    FROM stored_rows
    JOIN check_frequency USING (prediction_frequency, site_id, product_item_sku_id_encoded)
    WHERE is_regular
    GROUP BY ALL)
FROM (SELECT prediction_frequency, model_name, site_id, product_item_sku_id_encoded, fold,
             n - fold * horizon AS cut, dates[cut] AS origin_date, sold[cut - 29:cut] AS history,
             sold[cut + 1:cut + horizon] AS actuals, vectors[cut:cut + horizon] AS covariates
      FROM (SELECT *, unnest(range(1, n // horizon + 1))::INT AS fold FROM series)
      WHERE n - fold * horizon >= 30)
WHERE list_count(history || actuals) = len(history || actuals)
  AND list_count(covariates) = len(covariates)
