-- The current rows of the daily collection.
-- needs: current_rows
FROM current_rows WHERE prediction_frequency = 'D'
