-- The best of nine exponential smoothings of each series' training sales.
-- needs: current_rows
WITH fits AS (
    SELECT *, list_reduce(states, lambda so_far, seen: {
               level: so_far.level + alpha * (seen.level - so_far.level),
               error: so_far.error + (seen.level - so_far.level) ^ 2}) AS fit
    FROM (SELECT prediction_frequency, site_id, product_item_sku_id_encoded,
                 list({level: sales, error: 0::DOUBLE} ORDER BY creation_date) AS states,
                 unnest(range(1, 10)) / 10 AS alpha
          FROM current_rows
          WHERE has_sales AND NOT is_holdout
          GROUP BY 1, 2, 3))
SELECT prediction_frequency, site_id, product_item_sku_id_encoded, len(states) AS n_values,
       min(alpha) AS alpha, arg_min(fit.error, alpha) AS squared_error,
       arg_min(if(fit.level < 1e-9, 0, fit.level), alpha) AS forecast
FROM (FROM fits
      QUALIFY fit.error <= (1 + 1e-9) * min(fit.error) OVER (
          PARTITION BY prediction_frequency, site_id, product_item_sku_id_encoded))
GROUP BY ALL
