-- Each site's ten best sellers.
-- needs: counted_lines
SELECT site_id, sales_rank, sku_id_str, product_item_sku_id_encoded, units, unit_share,
       EXISTS (FROM daily_features d
               WHERE d.site_id = ranked.site_id AND d.creation_date IS NOT NULL
                 AND d.product_item_sku_id_encoded = c.product_item_sku_id_encoded) AS has_series
FROM (SELECT *, units / sum(units) OVER (PARTITION BY site_id) AS unit_share,
             (row_number() OVER (PARTITION BY site_id ORDER BY units DESC, sku_id_str))::INT
                 AS sales_rank
      FROM (SELECT site_id, sku_id_str, sum(quantity) AS units FROM counted_lines GROUP BY ALL)
      WHERE units > 0) ranked
LEFT JOIN sku_codes c USING (sku_id_str)
WHERE sales_rank <= 10
