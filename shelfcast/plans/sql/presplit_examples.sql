-- The labels on which the site-less models are fitted, and as holdout those they are scored on.
-- needs: scan_csv
WITH single AS (
    SELECT *, if(prediction_frequency = 'D', [1, 2, 3, 4, 5, 6, 7, 14, 28], [7, 14, 21, 28])
                  AS lags,
           list_count([*COLUMNS('^(base_price|is_|days_till_)|_of_')]) = 15 AS has_covariates
    FROM scan_csv
    QUALIFY count(*) OVER (PARTITION BY prediction_frequency, file_role,
                           product_item_sku_id_encoded, creation_date) = 1),
surrounded AS (
    SELECT *,
           list(creation_date) FILTER (sales IS NOT NULL) OVER (
               PARTITION BY prediction_frequency, product_item_sku_id_encoded, file_role) AS sold,
           list(creation_date) FILTER (file_role = 'full' AND has_covariates) OVER series
               AS covered,
           max(creation_date) FILTER (file_role = 'train') OVER series AS cut_date
    FROM single
    WINDOW series AS (PARTITION BY prediction_frequency, product_item_sku_id_encoded))
SELECT prediction_frequency, product_item_sku_id_encoded, creation_date, sales,
       file_role = 'full' AS is_holdout
FROM surrounded
WHERE sales IS NOT NULL AND list_has_all(sold, [creation_date - n FOR n IN lags])
  AND list_has_all(covered, [creation_date, creation_date - lags[1]])
  AND (file_role = 'train' OR creation_date > cut_date)
