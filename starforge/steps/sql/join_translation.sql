SELECT product_category_name AS category, row_no, product_category_name_english AS category_en
FROM raw_products LEFT JOIN category_translation USING (product_category_name)
