-- The covariates of the 30 days after each daily series.
-- needs: future_periods
SELECT * EXCLUDE (prediction_frequency, price_percent)
FROM future_periods
WHERE prediction_frequency = 'D' AND price_percent = 100
