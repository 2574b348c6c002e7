-- Both collections after the changes.
-- needs: newest_changes, current_rows
SELECT * EXCLUDE (feed_id, n_versions, was_stored), if(was_stored, 'updated', 'inserted') AS outcome
FROM newest_changes
UNION ALL BY NAME
SELECT collection_name, site_id, product_item_sku_id_encoded, creation_date,
       COLUMNS('^(sales|base_price|is_holiday|is_promotion|days_till_)|_of_'), 'kept' AS outcome
FROM (SELECT model_name AS collection_name, * FROM current_rows)
ANTI JOIN newest_changes
    USING (collection_name, site_id, product_item_sku_id_encoded, creation_date)
