-- Every site, SKU and day that has an order line.
SELECT DISTINCT site_id, sku_id_str, ts::DATE AS creation_date
FROM order_lines
WHERE site_id IS NOT NULL AND sku_id_str IS NOT NULL AND ts IS NOT NULL
