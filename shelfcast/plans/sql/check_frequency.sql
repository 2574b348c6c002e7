-- Repeated, off-grid and missing dates per series.
-- needs: stored_rows
SELECT prediction_frequency, site_id, product_item_sku_id_encoded, n_rows, first_date, last_date,
       n_rows - len(dates) AS n_repeated,
       len([d FOR d IN dates IF period_days = 7 AND isodow(d) != 7]) AS n_off_grid,
       len([d FOR d IN generate_series(first_date, last_date, INTERVAL 1 DAY)
            IF (period_days = 1 OR isodow(d) = 7) AND NOT list_contains(dates, d::DATE)])
           AS n_missing,
       n_repeated + n_off_grid + n_missing = 0 AS is_regular
FROM (SELECT prediction_frequency, period_days, site_id, product_item_sku_id_encoded,
             count(*) AS n_rows, min(creation_date) AS first_date, max(creation_date) AS last_date,
             list(DISTINCT creation_date) AS dates
      FROM stored_rows
      GROUP BY ALL)
