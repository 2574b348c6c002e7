-- History and forecast of every usable series as one flagged list.
-- needs: holdout_steps
SELECT prediction_frequency, site_id, product_item_sku_id_encoded,
       list_transform(history || units, lambda value, n: {
           date: (origin_date + (n - 30)::INT * period_days)::VARCHAR,
           sales: value,
           flag: (n <= 30)::INT}) AS data
FROM (SELECT prediction_frequency, site_id, product_item_sku_id_encoded, origin_date, period_days,
             history, list(units::DOUBLE ORDER BY step) AS units
      FROM holdout_steps
      GROUP BY ALL)
