-- Each request's code, and its status where no series is needed to tell it.
-- needs: batch_requests AS requests, judged_requests
SELECT * EXCLUDE (status),
       if(status IN ('missing_field', 'bad_frequency', 'unknown_sku'), status, NULL) AS problem
FROM judged_requests
