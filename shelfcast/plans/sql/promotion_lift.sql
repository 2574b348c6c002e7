-- Sales in and before each run of promoted days. A run starts on a day whose eve is not covered.
-- needs: current_days
WITH offers AS (
    SELECT *, {site: site_id, code: product_item_sku_id_encoded} AS series
    FROM promotions
    WHERE site_id IS NOT NULL AND product_item_sku_id_encoded IS NOT NULL
      AND start_date <= end_date),
starts AS (
    SELECT DISTINCT series, start_date AS run_start
    FROM offers o
    WHERE NOT EXISTS (FROM offers e
                      WHERE e.series = o.series
                        AND o.start_date - 1 BETWEEN e.start_date AND e.end_date)),
runs AS (
    SELECT o.series, run_start, max(end_date) AS run_end, count(*) AS n_promotions
    FROM offers o ASOF JOIN starts s ON o.series = s.series AND o.start_date >= s.run_start
    GROUP BY ALL),
sold AS (
    SELECT *, EXISTS (FROM offers o
                      WHERE o.series = d.series AND creation_date BETWEEN start_date AND end_date
                     ) AS is_covered
    FROM (SELECT {site: site_id, code: product_item_sku_id_encoded} AS series, creation_date, sales
          FROM current_days
          WHERE has_sales) d)
SELECT r.series.site AS site_id, r.series.code AS product_item_sku_id_encoded,
       run_start AS start_date, run_end AS end_date, n_promotions,
       count(sales) FILTER (creation_date >= run_start) AS n_days,
       avg(sales) FILTER (creation_date >= run_start) AS mean_sales,
       count(sales) FILTER (NOT is_covered) AS n_base_days,
       avg(sales) FILTER (NOT is_covered) AS base_sales,
       if(base_sales > 0, mean_sales / base_sales, NULL) AS lift
FROM runs r
LEFT JOIN sold s ON s.series = r.series AND creation_date BETWEEN run_start - 28 AND run_end
GROUP BY 1, 2, 3, 4, 5
