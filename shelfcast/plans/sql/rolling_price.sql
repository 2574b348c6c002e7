-- Trailing mean prices along the gapless daily grid.
-- needs: densify_dates
SELECT site_id, sku_id_str, creation_date, base_price,
       avg(base_price) OVER (series ROWS 2 PRECEDING) AS base_price_rolling_3,
       avg(base_price) OVER (series ROWS 6 PRECEDING) AS base_price_rolling_7,
       avg(base_price) OVER (series ROWS 29 PRECEDING) AS base_price_rolling_30
FROM densify_dates
WINDOW series AS (PARTITION BY site_id, sku_id_str ORDER BY creation_date)
