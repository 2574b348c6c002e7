-- The models' value for every example, by walking each tree from its root.
-- needs: lag_features, tree_lists
SELECT prediction_frequency, site_id, product_item_sku_id_encoded, creation_date, sales, is_holdout,
       sum(leaves[list_reduce(range(depth), lambda pos, _: coalesce(
           if(x[slots[pos]] <= thresholds[pos], lefts[pos], rights[pos]), pos), 1)]) AS prediction,
       sales - prediction AS residual
FROM (SELECT *, sales_lags || future_covariates || past_covariates AS x FROM lag_features)
JOIN tree_lists ON model_name = if(prediction_frequency = 'D', 'daily', 'weekly')
GROUP BY 1, 2, 3, 4, 5, 6
