-- Whether each selling day is on promotion.
-- needs: selling_days
SELECT *, (EXISTS (FROM promotions p JOIN sku_codes c USING (product_item_sku_id_encoded)
                   WHERE p.site_id = d.site_id AND c.sku_id_str = d.sku_id_str
                     AND d.creation_date BETWEEN start_date AND end_date))::INT AS is_promotion
FROM selling_days d
