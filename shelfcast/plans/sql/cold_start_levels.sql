-- Site and SKU factors after 20 passes, for requested pairs without a series. Odd updates set
-- the factors of codes, and even ones those of sites.
-- needs: current_days
WITH RECURSIVE levels AS (
    SELECT site_id, product_item_sku_id_encoded::VARCHAR AS code,
           avg(sales) FILTER (has_sales) AS level
    FROM current_days
    GROUP BY ALL),
factors AS (
    SELECT DISTINCT 0 AS updates, site_id AS owner, 1::DOUBLE AS factor FROM levels
    UNION ALL
    SELECT updates + 1, if(updates % 2 = 0, code, site_id), sum(level) / sum(factor)
    FROM factors JOIN levels ON owner = if(updates % 2 = 0, site_id, code)
    WHERE level > 0 AND updates < 40
    GROUP BY ALL)
SELECT asked.*, s.factor AS site_factor, c.factor AS sku_factor, s.factor * c.factor AS daily_sales
FROM (SELECT site_id, product_item_sku_id_encoded, count(*) AS n_requests
      FROM forecast_requests
      JOIN sku_codes USING (sku_id_str)
      ANTI JOIN current_days USING (site_id, product_item_sku_id_encoded)
      WHERE site_id IS NOT NULL
      GROUP BY ALL) asked
LEFT JOIN factors s ON s.updates = 40 AND s.owner = site_id
LEFT JOIN factors c ON c.updates = 39 AND c.owner = product_item_sku_id_encoded::VARCHAR
