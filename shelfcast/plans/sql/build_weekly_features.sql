-- The weekly collection that the order lines give.
-- needs: coded_weeks AS periods, with_covariates
SELECT * EXCLUDE (variant) FROM with_covariates
