-- Questions that make up at least half a percent of the valid requests.
-- needs: validate_requests
SELECT sku_id_str, prediction_frequency, site_id, count(*) AS n_requests
FROM validate_requests
WHERE status = 'valid'
GROUP BY 1, 2, 3
QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
