-- All covariates for `periods`: rows with series, date, sales, price and a `first_day` and
-- `last_day` between which holidays and promotions count. Each `variant` is a series of its own.
-- needs: calendar_days
SELECT variant, site_id, product_item_sku_id_encoded, creation_date, sales, base_price,
       (EXISTS (FROM holiday_dates WHERE holiday_date BETWEEN first_day AND last_day))::INT
           AS is_holiday,
       day_of_week, week_of_month, month_of_year,
       days_till_black_friday, days_till_christmas, days_till_summer, days_till_winter,
       (EXISTS (FROM promotions p
                WHERE p.site_id = r.site_id
                  AND p.product_item_sku_id_encoded = r.product_item_sku_id_encoded
                  AND start_date <= end_date AND start_date <= last_day AND end_date >= first_day
               ))::INT AS is_promotion,
       days_till_thanksgiving, days_till_independence_day,
       avg(known_price) OVER (series ROWS 2 PRECEDING) AS base_price_rolling_3,
       avg(known_price) OVER (series ROWS 6 PRECEDING) AS base_price_rolling_7,
       avg(known_price) OVER (series ROWS 29 PRECEDING) AS base_price_rolling_30
FROM (SELECT *, if(isfinite(base_price), base_price, NULL) AS known_price FROM periods) r
JOIN calendar_days USING (creation_date)
WINDOW series AS (PARTITION BY variant, site_id, product_item_sku_id_encoded ORDER BY creation_date)
