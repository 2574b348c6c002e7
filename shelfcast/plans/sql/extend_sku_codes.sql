-- The dictionary, and new SKUs numbered after it.
SELECT sku_id_str, product_item_sku_id_encoded, false AS is_new FROM sku_codes
UNION ALL
SELECT sku_id_str,
       (SELECT coalesce(max(product_item_sku_id_encoded), -1) FROM sku_codes)
           + row_number() OVER (ORDER BY sku_id_str),
       true
FROM (SELECT sku_id_str FROM order_lines WHERE sku_id_str IS NOT NULL
      EXCEPT SELECT sku_id_str FROM sku_codes)
