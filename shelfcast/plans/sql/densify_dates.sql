-- Daily totals on a gapless grid, with prices carried forward.
-- needs: rollup_daily
SELECT site_id, sku_id_str, creation_date, coalesce(sales, 0) AS sales,
       last_value(base_price IGNORE NULLS)
           OVER (PARTITION BY site_id, sku_id_str ORDER BY creation_date) AS base_price,
       n_lines IS NULL AS is_added
FROM (SELECT site_id, sku_id_str,
             unnest(generate_series(min(creation_date), max(creation_date), INTERVAL 1 DAY))::DATE
                 AS creation_date
      FROM rollup_daily
      GROUP BY site_id, sku_id_str)
LEFT JOIN rollup_daily USING (site_id, sku_id_str, creation_date)
