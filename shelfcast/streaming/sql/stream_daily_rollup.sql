-- Daily totals once every line has arrived.
-- needs: counted_lines
SELECT site_id, sku_id_str, creation_date, sum(quantity) AS sales,
       avg(price) FILTER (isfinite(price)) AS base_price, count(*) AS n_lines,
       count(*) FILTER (received_at::DATE > creation_date) AS n_late
FROM counted_lines
GROUP BY ALL
