-- The typed members and status of each feature document.
WITH documents AS (
    SELECT DISTINCT feed_id, collection_name, if(json_valid(body), body, NULL) AS doc
    FROM document_feed),
members AS (
    SELECT feed_id, key, if(type = 'VARCHAR', value ->> '$', NULL) AS text,
           if(type IN ('BIGINT', 'UBIGINT'), try_cast(value AS BIGINT), NULL) AS whole,
           if(type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(value AS DOUBLE), NULL) AS number
    FROM documents, json_each(doc)
    WHERE json_type(doc) = 'OBJECT'
    QUALIFY id = max(id) OVER (PARTITION BY feed_id, key)),
typed AS (
    SELECT feed_id, text['site_id'] AS site_id,
           whole['product_item_sku_id_encoded'] AS product_item_sku_id_encoded,
           try_cast(regexp_extract(text['creation_date'], '^\d{4}-\d\d-\d\d$') AS DATE)
               AS creation_date,
           number['sales'] AS sales, number['base_price'] AS base_price,
           try_cast(whole['is_holiday'] AS INT) AS is_holiday,
           try_cast(whole['day_of_week'] AS INT) AS day_of_week,
           try_cast(whole['week_of_month'] AS INT) AS week_of_month,
           try_cast(whole['month_of_year'] AS INT) AS month_of_year,
           try_cast(whole['days_till_black_friday'] AS INT) AS days_till_black_friday,
           try_cast(whole['days_till_christmas'] AS INT) AS days_till_christmas,
           try_cast(whole['days_till_summer'] AS INT) AS days_till_summer,
           try_cast(whole['days_till_winter'] AS INT) AS days_till_winter,
           try_cast(whole['is_promotion'] AS INT) AS is_promotion,
           try_cast(whole['days_till_thanksgiving'] AS INT) AS days_till_thanksgiving,
           try_cast(whole['days_till_independence_day'] AS INT) AS days_till_independence_day,
           number['base_price_rolling_3'] AS base_price_rolling_3,
           number['base_price_rolling_7'] AS base_price_rolling_7,
           number['base_price_rolling_30'] AS base_price_rolling_30
    FROM (SELECT feed_id, map(list(key), list(text)) AS text, map(list(key), list(whole)) AS whole,
                 map(list(key), list(number)) AS number
          FROM members
          GROUP BY feed_id))
SELECT feed_id, collection_name,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN site_id IS NULL OR product_item_sku_id_encoded IS NULL OR creation_date IS NULL
                THEN 'missing_key'
            ELSE 'ok' END AS status,
       typed.* EXCLUDE (feed_id)
FROM documents LEFT JOIN typed USING (feed_id)
