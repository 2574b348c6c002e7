-- The date covariates of every day from 1960 to 2099, found by searching the days ahead.
SELECT d AS creation_date,
       (isodow(d) - 1)::INT AS day_of_week,
       ceil(day(d) / 7)::INT AS week_of_month,
       month(d)::INT AS month_of_year,
       (min(d) FILTER (isodow(d - 1) = 4 AND strftime(d - 1, '%m-%d') BETWEEN '11-22' AND '11-28')
           OVER ahead - d)::INT AS days_till_black_friday,
       (min(d) FILTER (strftime(d, '%m-%d') = '12-25') OVER ahead - d)::INT AS days_till_christmas,
       (min(d) FILTER (strftime(d, '%m-%d') = '06-21') OVER ahead - d)::INT AS days_till_summer,
       (min(d) FILTER (strftime(d, '%m-%d') = '12-21') OVER ahead - d)::INT AS days_till_winter,
       (min(d) FILTER (isodow(d) = 4 AND strftime(d, '%m-%d') BETWEEN '11-22' AND '11-28')
           OVER ahead - d)::INT AS days_till_thanksgiving,
       (min(d) FILTER (strftime(d, '%m-%d') = '07-04') OVER ahead - d)::INT
           AS days_till_independence_day
FROM (SELECT range::DATE AS d FROM range(DATE '1960-01-01', DATE '2101-01-01', INTERVAL 1 DAY))
WINDOW ahead AS (ORDER BY d DESC)
