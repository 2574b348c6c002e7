-- The latest load of each date, marked as training or holdout.
-- needs: stored_rows
SELECT *, row_number() OVER (series ORDER BY creation_date DESC) <= count(*) OVER series // 10
              AS is_holdout
FROM (SELECT *, count(*) OVER loads AS n_loads
      FROM stored_rows
      WINDOW loads AS (
          PARTITION BY prediction_frequency, site_id, product_item_sku_id_encoded, creation_date)
      QUALIFY _id = max(_id) OVER loads)
WINDOW series AS (PARTITION BY prediction_frequency, site_id, product_item_sku_id_encoded)
