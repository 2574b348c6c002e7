-- When each forecast series runs out of stock, and when to order.
-- needs: future_forecast, one_step_predictions
WITH offsets AS (
    SELECT site_id, product_item_sku_id_encoded,
           list(residual ORDER BY residual)[count(*) - count(*) // 10] AS high_offset
    FROM one_step_predictions
    WHERE prediction_frequency = 'D' AND NOT is_holdout
    GROUP BY ALL),
reports AS (
    SELECT site_id, product_item_sku_id_encoded, on_hand, lead_time_days
    FROM stock_levels JOIN future_forecast USING (site_id, product_item_sku_id_encoded)
    WHERE step = 1 AND stock_date < creation_date
      AND isfinite(on_hand) AND lead_time_days BETWEEN 0 AND 365
    QUALIFY row_number() OVER (PARTITION BY site_id, product_item_sku_id_encoded
                               ORDER BY stock_date DESC, stock_id DESC) = 1),
demand AS (
    SELECT *, sum(sales) OVER so_far AS expected,
           sum(greatest(round_even(prediction + greatest(coalesce(high_offset, 0), 0), 0), 0))
               OVER so_far AS high
    FROM future_forecast LEFT JOIN offsets USING (site_id, product_item_sku_id_encoded)
    WINDOW so_far AS (PARTITION BY site_id, product_item_sku_id_encoded ORDER BY step))
SELECT site_id, product_item_sku_id_encoded, on_hand, lead_time_days,
       if(lead_time_days = 0, 0, max(high) FILTER (step = lead_time_days))::BIGINT AS reorder_point,
       min(creation_date) FILTER (expected > on_hand) AS stockout_date,
       min(creation_date) FILTER (high > on_hand) AS risk_date,
       risk_date - lead_time_days AS reorder_date,
       CASE WHEN on_hand IS NULL THEN 'no_report' WHEN risk_date IS NULL THEN 'beyond_horizon'
            WHEN reorder_date < min(creation_date) THEN 'overdue' ELSE 'planned' END AS status
FROM demand LEFT JOIN reports USING (site_id, product_item_sku_id_encoded)
GROUP BY 1, 2, 3, 4
