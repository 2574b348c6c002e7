-- What each request's frequency selects.
SELECT request_id, prediction_frequency, collection, model_name, horizon
FROM forecast_requests
LEFT JOIN (VALUES ('D', 'daily', 'daily', 30), ('W', 'weekly', 'weekly', 7))
    routes(prediction_frequency, collection, model_name, horizon) USING (prediction_frequency)
