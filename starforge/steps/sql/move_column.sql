SELECT row_no, seller_id, state, zip, city FROM raw_sellers
