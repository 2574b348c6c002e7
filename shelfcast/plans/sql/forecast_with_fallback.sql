-- Units over the horizon per request, by the model or else by smoothing.
-- needs: batch_requests AS requests, judged_requests, forecast_series, smoothing_baseline
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN 'model' WHEN n_values > 0 THEN 'smoothing' END AS method,
       if(status = 'ok', total,
          round_even(forecast * if(prediction_frequency = 'D', 30, 7), 0))::BIGINT AS units
FROM judged_requests
LEFT JOIN smoothing_baseline USING (prediction_frequency, site_id, product_item_sku_id_encoded)
LEFT JOIN (SELECT prediction_frequency, site_id, product_item_sku_id_encoded, sum(sales) AS total
           FROM forecast_series
           GROUP BY ALL) USING (prediction_frequency, site_id, product_item_sku_id_encoded)
