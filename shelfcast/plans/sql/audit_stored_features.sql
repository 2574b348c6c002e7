-- Stored covariates that differ from what their date and prices give.
-- needs: current_rows, calendar_days
WITH expected AS (
    SELECT _id, prediction_frequency, c.* EXCLUDE (creation_date),
           avg(known_price) OVER (series ROWS 2 PRECEDING) AS base_price_rolling_3,
           avg(known_price) OVER (series ROWS 6 PRECEDING) AS base_price_rolling_7,
           avg(known_price) OVER (series ROWS 29 PRECEDING) AS base_price_rolling_30
    FROM (SELECT *, if(isfinite(base_price), base_price, NULL) AS known_price FROM current_rows)
    JOIN calendar_days c USING (creation_date)
    WINDOW series AS (PARTITION BY prediction_frequency, site_id, product_item_sku_id_encoded
                      ORDER BY creation_date))
SELECT prediction_frequency, site_id, product_item_sku_id_encoded, creation_date, feature,
       if(isfinite(raw), raw, NULL) AS stored_value, expected_value
FROM (FROM current_rows
      UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('_of_|days_till_|_rolling_'))))
JOIN (FROM expected UNPIVOT (expected_value FOR feature IN (COLUMNS('_of_|days_till_|_rolling_'))))
    USING (prediction_frequency, _id, feature)
WHERE stored_value IS NULL OR abs(stored_value - expected_value) > 0.0051
