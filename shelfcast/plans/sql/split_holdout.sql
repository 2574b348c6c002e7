-- Each series as a training list and a holdout list.
-- needs: current_rows
SELECT prediction_frequency, site_id, product_item_sku_id_encoded, count(*) AS n_rows,
       max(creation_date) FILTER (NOT is_holdout) AS train_end,
       list(entry ORDER BY creation_date) FILTER (NOT is_holdout) AS train,
       coalesce(list(entry ORDER BY creation_date) FILTER (is_holdout), []) AS holdout
FROM (SELECT *, {creation_date: creation_date, sales: sales} AS entry FROM current_rows)
GROUP BY ALL
