-- The order lines that count, once each, with their day.
SELECT DISTINCT line_id, site_id, sku_id_str, ts::DATE AS creation_date,
                quantity, price, received_at
FROM order_lines
WHERE site_id IS NOT NULL AND sku_id_str IS NOT NULL AND ts IS NOT NULL AND isfinite(quantity)
