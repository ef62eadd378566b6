SELECT dimension, natural_id,
       (coalesce((SELECT max(sk) FROM dimension_members m WHERE m.dimension = r.dimension), 0)
        + row_number() OVER (PARTITION BY dimension ORDER BY first_row_no))::INT AS sk,
       referring_rows, first_row_no
FROM referred_members r ANTI JOIN dimension_members USING (dimension, natural_id)
