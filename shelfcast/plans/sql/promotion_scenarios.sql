-- Units over 30 days with planned, no and constant promotion.
-- needs: future_windows AS windows, rolled_forward
SELECT site_id, product_item_sku_id_encoded, promoted_days AS planned_days,
       (sum(units) FILTER (scenario = 'planned'))::BIGINT AS units_planned,
       (sum(units) FILTER (scenario = 'without'))::BIGINT AS units_without,
       (sum(units) FILTER (scenario = 'always'))::BIGINT AS units_always,
       units_planned - units_without AS uplift
FROM rolled_forward
WHERE prediction_frequency = 'D' AND price_percent = 100
GROUP BY 1, 2, 3
