-- Model and last-value error per step, by site and overall.
-- needs: holdout_steps
SELECT prediction_frequency, site_id, step, count(*) AS n_series,
       avg(abs(units - actual)) AS model_mae, avg(abs(history[-1] - actual)) AS naive_mae,
       model_mae / nullif(naive_mae, 0) AS mae_ratio
FROM holdout_steps
WHERE actual IS NOT NULL
GROUP BY prediction_frequency, step, ROLLUP (site_id)
