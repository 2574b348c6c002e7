-- The gapless daily grid of SKUs that have a code.
-- needs: densify_dates
SELECT *, 0 AS variant, creation_date AS first_day, creation_date AS last_day
FROM densify_dates JOIN sku_codes USING (sku_id_str)
