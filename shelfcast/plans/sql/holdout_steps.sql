-- Forecast steps from the end of training, with the actual sales where they are finite.
-- needs: holdout_windows AS windows, rolled_forward
SELECT *, origin_date + step * period_days AS creation_date,
       if(isfinite(actuals[step]), actuals[step], NULL) AS actual
FROM rolled_forward
