SELECT row_no, product_id, product_category_name, weight_g, length_cm, height_cm, width_cm FROM raw_products
