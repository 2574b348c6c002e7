-- Gapless daily totals added up by week, dated by the Sunday.
-- needs: densify_dates
SELECT site_id, sku_id_str, date_trunc('week', creation_date)::DATE + 6 AS creation_date,
       sum(sales) AS sales, avg(base_price) AS base_price, count(*)::INT AS n_days
FROM densify_dates
GROUP BY 1, 2, 3
