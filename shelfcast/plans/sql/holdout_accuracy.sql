-- Error measures per forecast series.
-- needs: holdout_steps
SELECT prediction_frequency, site_id, product_item_sku_id_encoded, count(actual)::INT AS n_scored,
       avg(abs(units - actual)) AS mae, sqrt(avg((units - actual) ^ 2)) AS rmse,
       avg(units - actual) AS bias, sum(abs(units - actual)) / nullif(sum(abs(actual)), 0) AS wape
FROM holdout_steps
GROUP BY ALL
