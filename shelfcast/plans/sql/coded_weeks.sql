-- The weeks of SKUs that have a code, with the span of days that each really holds.
-- needs: coded_days
SELECT variant, site_id, product_item_sku_id_encoded,
       date_trunc('week', creation_date)::DATE + 6 AS creation_date,
       sum(sales) AS sales, avg(base_price) AS base_price,
       min(first_day) AS first_day, max(last_day) AS last_day
FROM coded_days
GROUP BY 1, 2, 3, 4
