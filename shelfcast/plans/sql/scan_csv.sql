-- The typed rows of the CSV exports. Splitting at quotes puts quoted text at the even places,
-- where commas are masked before the line is split into fields.
WITH lines AS (
    SELECT file_id, prediction_frequency, file_role, line_no,
           string_split(array_to_string(list_transform(string_split(line, '"'), lambda part, n:
               if(n % 2 = 0, replace(part, ',', ';'), part)), ''), ',') AS fields
    FROM (SELECT *, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
          FROM (SELECT * EXCLUDE (csv_text), string_split_regex(csv_text, '\r?\n') AS texts
                FROM csv_files))),
cells AS (
    SELECT file_id, prediction_frequency, file_role, line_no, name,
           try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\d$') AS DATE) AS day,
           try_cast(regexp_extract(text, '^[+-]?\d+$') AS BIGINT) AS whole,
           try_cast(whole AS INT) AS small,
           try_cast(regexp_extract(text, '^[-+.0-9eE]+$') AS DOUBLE) AS number
    FROM (SELECT l.* EXCLUDE (fields), unnest(h.fields) AS name,
                 trim(unnest(l.fields), ' ' || chr(9)) AS text
          FROM lines l JOIN lines h ON h.file_id = l.file_id AND h.line_no = 1 AND l.line_no > 1))
SELECT * EXCLUDE (line_no)
FROM (SELECT file_id, prediction_frequency, file_role, line_no,
             max(whole) FILTER (name = 'product_item_sku_id_encoded')
                 AS product_item_sku_id_encoded,
             max(day) FILTER (name = 'creation_date') AS creation_date,
             max(number) FILTER (name = 'sales') AS sales,
             max(number) FILTER (name = 'base_price') AS base_price,
             max(small) FILTER (name = 'is_holiday') AS is_holiday,
             max(small) FILTER (name = 'day_of_week') AS day_of_week,
             max(small) FILTER (name = 'week_of_month') AS week_of_month,
             max(small) FILTER (name = 'month_of_year') AS month_of_year,
             max(small) FILTER (name = 'days_till_black_friday') AS days_till_black_friday,
             max(small) FILTER (name = 'days_till_christmas') AS days_till_christmas,
             max(small) FILTER (name = 'days_till_summer') AS days_till_summer,
             max(small) FILTER (name = 'days_till_winter') AS days_till_winter,
             max(small) FILTER (name = 'is_promotion') AS is_promotion,
             max(small) FILTER (name = 'days_till_thanksgiving') AS days_till_thanksgiving,
             max(small) FILTER (name = 'days_till_independence_day') AS days_till_independence_day,
             max(number) FILTER (name = 'base_price_rolling_3') AS base_price_rolling_3,
             max(number) FILTER (name = 'base_price_rolling_7') AS base_price_rolling_7,
             max(number) FILTER (name = 'base_price_rolling_30') AS base_price_rolling_30
      FROM cells
      WHERE isfinite(number) IS NOT false
      GROUP BY ALL)
WHERE product_item_sku_id_encoded IS NOT NULL AND creation_date IS NOT NULL
