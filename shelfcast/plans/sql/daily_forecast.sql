-- History and forecast rows of the daily requests.
-- needs: answer_rows
SELECT request_id, date, site_id, sku_id_str, sales, flag
FROM answer_rows
WHERE prediction_frequency = 'D'
