-- The rows that new order lines append to the daily collection.
-- needs: continued_days AS periods, with_covariates
SELECT * EXCLUDE (variant) FROM with_covariates WHERE sales IS NOT NULL
