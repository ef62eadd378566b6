SELECT row_no, zip::VARCHAR AS zip FROM raw_customers
