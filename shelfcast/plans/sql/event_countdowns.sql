-- Days from each selling day to the retail events.
-- needs: selling_days, calendar_days
SELECT site_id, sku_id_str, creation_date, COLUMNS('days_till_')
FROM selling_days JOIN calendar_days USING (creation_date)
