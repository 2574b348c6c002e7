-- Whether each request can be answered.
-- needs: batch_requests AS requests, judged_requests
SELECT request_id, product_item_sku_id_encoded, status FROM judged_requests
