-- Windows from the end of each series that can be continued, per price and promotion scenario.
-- needs: current_rows, future_periods
WITH ends AS (
    SELECT e.prediction_frequency, e.model_name, e.period_days, e.site_id,
           e.product_item_sku_id_encoded, e.creation_date AS origin_date,
           e.covariates AS last_covariates, list(r.sales ORDER BY r.creation_date) AS history
    FROM (FROM current_rows
          QUALIFY creation_date = max(creation_date) OVER (
              PARTITION BY prediction_frequency, site_id, product_item_sku_id_encoded)) e
    JOIN current_rows r USING (prediction_frequency, site_id, product_item_sku_id_encoded)
    WHERE e.has_covariates AND (e.period_days = 1 OR isodow(e.creation_date) = 7) AND r.has_sales
      AND (e.creation_date - r.creation_date) % e.period_days = 0
      AND e.creation_date - r.creation_date < e.longest_lag * e.period_days
    GROUP BY ALL
    HAVING count(*) = any_value(e.longest_lag))
SELECT ends.*, price_percent, scenario, base_price, promoted_days,
       [last_covariates] || vectors AS covariates
FROM ends
JOIN (SELECT prediction_frequency, site_id, product_item_sku_id_encoded, price_percent, scenario,
             base_price, sum(is_promotion)::INT AS promoted_days,
             list([base_price, is_holiday, day_of_week, week_of_month, month_of_year,
                   days_till_black_friday, days_till_christmas, days_till_summer, days_till_winter,
                   CASE scenario WHEN 'without' THEN 0 WHEN 'always' THEN 1 ELSE is_promotion END,
                   days_till_thanksgiving, days_till_independence_day,
                   base_price_rolling_3, base_price_rolling_7, base_price_rolling_30]::DOUBLE[]
                  ORDER BY step) AS vectors
      FROM (SELECT *, unnest(['planned', 'without', 'always']) AS scenario FROM future_periods)
      WHERE scenario = 'planned' OR price_percent = 100
      GROUP BY ALL) USING (prediction_frequency, site_id, product_item_sku_id_encoded)
