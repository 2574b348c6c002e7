-- Counts, means and Kolmogorov-Smirnov distance between training and held-out values.
-- needs: current_rows
WITH cells AS (
    SELECT prediction_frequency, site_id, is_holdout, feature, if(isfinite(raw), raw, NULL) AS value
    FROM (SELECT prediction_frequency, site_id, is_holdout,
                 COLUMNS('^(sales|base_price|is_holiday|is_promotion|days_till_)|_of_')::DOUBLE
          FROM current_rows)
    UNPIVOT INCLUDE NULLS (
        raw FOR feature IN (COLUMNS(* EXCLUDE (prediction_frequency, site_id, is_holdout))))),
shares AS (
    SELECT *,
           count(value) FILTER (is_holdout) OVER (pool ORDER BY value)
               / nullif(count(value) FILTER (is_holdout) OVER pool, 0)
           - count(value) FILTER (NOT is_holdout) OVER (pool ORDER BY value)
               / nullif(count(value) FILTER (NOT is_holdout) OVER pool, 0) AS gap
    FROM cells
    WINDOW pool AS (PARTITION BY prediction_frequency, site_id, feature))
SELECT prediction_frequency, site_id, feature,
       count(value) FILTER (NOT is_holdout) AS n_train,
       count(value) FILTER (is_holdout) AS n_holdout,
       avg(value) FILTER (NOT is_holdout) AS mean_train,
       avg(value) FILTER (is_holdout) AS mean_holdout,
       max(abs(gap)) AS ks_distance
FROM shares
GROUP BY ALL
