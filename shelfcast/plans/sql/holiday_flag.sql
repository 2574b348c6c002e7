-- Whether each selling day is a holiday.
-- needs: selling_days
SELECT *, (EXISTS (FROM holiday_dates WHERE holiday_date = creation_date))::INT AS is_holiday
FROM selling_days
