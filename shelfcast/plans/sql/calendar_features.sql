-- Weekday, week of month and month of each selling day.
-- needs: selling_days, calendar_days
SELECT site_id, sku_id_str, creation_date, day_of_week, week_of_month, month_of_year
FROM selling_days JOIN calendar_days USING (creation_date)
