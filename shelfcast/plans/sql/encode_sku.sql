-- Sold SKUs, numbered alphabetically.
SELECT sku_id_str, row_number() OVER (ORDER BY sku_id_str) - 1 AS product_item_sku_id_encoded
FROM (SELECT DISTINCT sku_id_str FROM order_lines WHERE sku_id_str IS NOT NULL)
