SELECT row_no, time_sk FROM raw_reviews JOIN dim_date ON date = review_creation_date::DATE
