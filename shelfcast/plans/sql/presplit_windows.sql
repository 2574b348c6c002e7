-- The windows of site-less series whose training and full rows are both regular and finite.
-- needs: scan_csv
WITH exports AS (
    SELECT *, if(prediction_frequency = 'D', 1, 7) AS period_days,
           creation_date - lag(creation_date) OVER (side ORDER BY creation_date) AS gap
    FROM scan_csv
    WHERE prediction_frequency IN ('D', 'W')
    WINDOW side AS (PARTITION BY prediction_frequency, file_role, product_item_sku_id_encoded)),
regular AS (
    FROM exports
    QUALIFY bool_and(coalesce(gap = period_days, true)
                     AND (period_days = 1 OR isodow(creation_date) = 7))
        OVER (PARTITION BY prediction_frequency, file_role, product_item_sku_id_encoded)),
trained AS (
    SELECT prediction_frequency, product_item_sku_id_encoded, max(creation_date) AS origin_date,
           list_reverse(list(sales ORDER BY creation_date DESC)[:30]) AS history,
           if(prediction_frequency = 'D', 30, 4) AS horizon
    FROM regular
    WHERE file_role = 'train'
    GROUP BY ALL
    HAVING count(*) >= if(prediction_frequency = 'D', 28, 4))
FROM (SELECT trained.*, period_days,
             if(period_days = 1, 'presplit_daily', 'presplit_weekly') AS model_name,
             list([base_price, is_holiday, day_of_week, week_of_month, month_of_year,
                   days_till_black_friday, days_till_christmas, days_till_summer, days_till_winter,
                   is_promotion, days_till_thanksgiving, days_till_independence_day,
                   base_price_rolling_3, base_price_rolling_7, base_price_rolling_30]::DOUBLE[]
                  ORDER BY creation_date) AS covariates
      FROM trained JOIN regular USING (prediction_frequency, product_item_sku_id_encoded)
      WHERE file_role = 'full' AND creation_date - origin_date BETWEEN 0 AND horizon * period_days
      GROUP BY ALL)
WHERE list_count(history) = len(history) AND list_count(flatten(covariates)) = 15 * (horizon + 1)
