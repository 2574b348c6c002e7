-- The usable document with the greatest feed id for each collection, series and date.
-- needs: scan_documents, stored_rows
SELECT collection_name, site_id, product_item_sku_id_encoded, creation_date, feed_id,
       count(*) OVER versions AS n_versions,
       EXISTS (FROM stored_rows s
               WHERE s.model_name = d.collection_name AND s.site_id = d.site_id
                 AND s.product_item_sku_id_encoded = d.product_item_sku_id_encoded
                 AND s.creation_date = d.creation_date) AS was_stored,
       d.* EXCLUDE (feed_id, collection_name, status, site_id, product_item_sku_id_encoded,
                    creation_date)
FROM scan_documents d
WHERE status = 'ok' AND collection_name IN ('daily', 'weekly')
WINDOW versions
    AS (PARTITION BY collection_name, site_id, product_item_sku_id_encoded, creation_date)
QUALIFY feed_id = max(feed_id) OVER versions
