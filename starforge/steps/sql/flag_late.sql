SELECT row_no, coalesce(delay_days > 0, false)::TINYINT AS is_late FROM conditional_value
