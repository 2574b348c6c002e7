-- The windows of series that can be forecast from the end of training.
-- needs: series_status
FROM series_status WHERE status = 'ok'
