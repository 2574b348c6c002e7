-- The daily collection that the order lines give.
-- needs: coded_days AS periods, with_covariates
SELECT * EXCLUDE (variant) FROM with_covariates
