-- Units, mean price and line count per site, SKU and day.
-- needs: counted_lines
SELECT site_id, sku_id_str, creation_date, sum(quantity) AS sales,
       avg(price) FILTER (isfinite(price)) AS base_price, count(*) AS n_lines
FROM counted_lines
GROUP BY ALL
