-- Forecast and history lists for site-less requests.
-- needs: presplit_windows AS windows, rolled_forward
SELECT request_id, pred_data,
       list_transform(history, lambda value, n: {
           date: (origin_date + (n - len(history))::INT * period_days)::VARCHAR,
           sales: value}) AS last_30_data
FROM forecast_requests
JOIN sku_codes USING (sku_id_str)
JOIN (SELECT prediction_frequency, product_item_sku_id_encoded, origin_date, period_days, history,
             list({date: (origin_date + step * period_days)::VARCHAR, sales: units::DOUBLE}
                  ORDER BY step) AS pred_data
      FROM rolled_forward
      GROUP BY ALL) USING (prediction_frequency, product_item_sku_id_encoded)
