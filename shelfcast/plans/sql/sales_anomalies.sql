-- Periods whose residual has a modified z-score beyond 3.5.
-- needs: one_step_predictions
WITH centred AS (
    SELECT *, residual - median(residual) OVER (
               PARTITION BY prediction_frequency, site_id, product_item_sku_id_encoded) AS deviation
    FROM one_step_predictions),
scored AS (
    SELECT *, 0.6745::DOUBLE * deviation / nullif(median(abs(deviation)) OVER (
               PARTITION BY prediction_frequency, site_id, product_item_sku_id_encoded), 0) AS score
    FROM centred)
SELECT prediction_frequency, site_id, product_item_sku_id_encoded, creation_date, sales, prediction,
       score, if(score > 0, 'spike', 'drop') AS kind
FROM scored
WHERE abs(score) > 3.5
