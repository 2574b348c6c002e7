-- Future units and revenue per day by site, by SKU and overall.
-- needs: future_forecast
SELECT ['site', 'sku', 'total'][grouping(site_id, product_item_sku_id_encoded)] AS grain,
       site_id, product_item_sku_id_encoded, creation_date, count(*) AS n_series,
       sum(sales)::BIGINT AS units, sum(sales * base_price) AS revenue
FROM future_forecast
GROUP BY creation_date, GROUPING SETS ((site_id), (product_item_sku_id_encoded), ())
