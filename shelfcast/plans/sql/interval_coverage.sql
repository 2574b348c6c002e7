-- Where held-out sales fall relative to the forecast bands.
-- needs: forecast_intervals, stored_rows
SELECT prediction_frequency, step, count(*) AS n_series,
       count(*) FILTER (sold.sales < sales_low) / n_series AS share_below,
       count(*) FILTER (sold.sales BETWEEN sales_low AND sales_high) / n_series AS share_inside,
       count(*) FILTER (sold.sales > sales_high) / n_series AS share_above,
       avg(sales_high - sales_low) AS mean_width
FROM forecast_intervals
JOIN stored_rows sold
    USING (prediction_frequency, site_id, product_item_sku_id_encoded, creation_date)
WHERE has_sales AND n_residuals > 0
GROUP BY 1, 2
