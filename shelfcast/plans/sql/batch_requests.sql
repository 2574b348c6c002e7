-- The batch of requests, none of which had to be parsed.
SELECT *, 'valid' AS status FROM forecast_requests
