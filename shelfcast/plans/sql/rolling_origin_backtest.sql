-- Totals and error of the forecast from each past cut-off.
-- needs: backtest_windows AS windows, rolled_forward
SELECT prediction_frequency, site_id, product_item_sku_id_encoded, fold, origin_date,
       sum(units)::BIGINT AS forecast_total, sum(actuals[step]) AS actual_total,
       avg(abs(units - actuals[step])) AS mae
FROM rolled_forward
GROUP BY ALL
