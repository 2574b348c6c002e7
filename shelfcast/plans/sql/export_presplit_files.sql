-- All sites pooled into one series per code, in full and without its last tenth.
-- needs: current_rows
SELECT prediction_frequency, file_role, * EXCLUDE (prediction_frequency, file_role, is_holdout)
FROM (SELECT *, unnest(if(is_holdout, ['full'], ['full', 'train'])) AS file_role
      FROM (SELECT prediction_frequency, product_item_sku_id_encoded, creation_date,
                   sum(sales) FILTER (has_sales) AS sales,
                   avg(base_price) FILTER (isfinite(base_price)) AS base_price,
                   max(COLUMNS('^(is_holiday|is_promotion|days_till_)|_of_')),
                   avg(if(isfinite(COLUMNS('_rolling_')), COLUMNS('_rolling_'), NULL)),
                   row_number() OVER (series ORDER BY creation_date DESC)
                       <= count(*) OVER series // 10 AS is_holdout
            FROM current_rows
            WHERE period_days = 1 OR isodow(creation_date) = 7
            GROUP BY 1, 2, 3
            WINDOW series AS (PARTITION BY prediction_frequency, product_item_sku_id_encoded)))
