WITH places AS (
    SELECT row_no, row_number() OVER (ORDER BY row_no) AS place, count(*) OVER () AS total FROM raw_order_items
), first_matches AS (
    SELECT row_number() OVER (ORDER BY min(row_no)) AS order_item_sk, min(row_no) AS row_no
    FROM item_matches GROUP BY order_id, order_item_id
)
SELECT f.*, 1 + (place > total // 6)::INT + (place > total // 2)::INT AS delivery
FROM fact_order_item f JOIN first_matches USING (order_item_sk) JOIN places USING (row_no)
