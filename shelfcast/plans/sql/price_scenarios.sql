-- Units and revenue over 30 days at each price level.
-- needs: future_windows AS windows, rolled_forward
WITH scenarios AS (
    SELECT site_id, product_item_sku_id_encoded, price_percent, base_price,
           sum(units)::BIGINT AS units, sum(units) * base_price AS revenue,
           max(sum(units) * base_price)
               OVER (PARTITION BY site_id, product_item_sku_id_encoded) AS top
    FROM rolled_forward
    WHERE prediction_frequency = 'D' AND scenario = 'planned'
    GROUP BY 1, 2, 3, 4)
SELECT * EXCLUDE (top),
       row_number() OVER (PARTITION BY site_id, product_item_sku_id_encoded
                          ORDER BY revenue < top - 0.0001, abs(price_percent - 100), price_percent
                         ) = 1 AS is_best
FROM scenarios
