-- Each request's status and answer.
-- needs: batch_requests AS requests, judged_requests, series_timelines
SELECT request_id, status, data
FROM judged_requests
LEFT JOIN series_timelines USING (prediction_frequency, site_id, product_item_sku_id_encoded)
