-- The repaired daily collection.
-- needs: repaired_days AS periods, with_covariates
SELECT with_covariates.* EXCLUDE (variant), outcome
FROM with_covariates JOIN periods USING (site_id, product_item_sku_id_encoded, creation_date)
