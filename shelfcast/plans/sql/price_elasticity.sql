-- The slope of log sales on log price per SKU, both centred within each site.
-- needs: current_rows
WITH centred AS (
    SELECT site_id, product_item_sku_id_encoded,
           ln(base_price) - avg(ln(base_price)) OVER series AS x,
           ln(sales) - avg(ln(sales)) OVER series AS y,
           base_price > min(base_price) OVER series AS is_dearer
    FROM current_rows
    WHERE prediction_frequency = 'W' AND is_promotion = 0 AND has_sales AND sales > 0
      AND isfinite(base_price) AND base_price > 0
    WINDOW series AS (PARTITION BY site_id, product_item_sku_id_encoded))
SELECT product_item_sku_id_encoded, count(*) AS n_rows, count(DISTINCT site_id) AS n_sites,
       CASE WHEN NOT bool_or(is_dearer) THEN NULL
            WHEN abs(sum(x * y) / sum(x * x)) < 1e-9 THEN 0
            ELSE sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY ALL
