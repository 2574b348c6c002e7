-- The rows of both collections that have a full key, with the facts of their frequency.
SELECT *, list_bool_and([coalesce(isfinite(c), false) FOR c IN covariates]) AS has_covariates,
       coalesce(isfinite(sales), false) AS has_sales
FROM (SELECT *,
             [base_price, is_holiday, day_of_week, week_of_month, month_of_year,
              days_till_black_friday, days_till_christmas, days_till_summer, days_till_winter,
              is_promotion, days_till_thanksgiving, days_till_independence_day,
              base_price_rolling_3, base_price_rolling_7, base_price_rolling_30]::DOUBLE[]
                 AS covariates
      FROM (SELECT 'D' AS prediction_frequency, 'daily' AS model_name, 1 AS period_days,
                   30 AS horizon, 28 AS longest_lag, *
            FROM daily_features
            UNION ALL
            SELECT 'W', 'weekly', 7, 7, 4, * FROM weekly_features))
WHERE site_id IS NOT NULL AND product_item_sku_id_encoded IS NOT NULL AND creation_date IS NOT NULL
