WITH RECURSIVE owners AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM owners a JOIN owners b USING (customer_unique_id)
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM owners
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
), members AS (
    SELECT customer_id, min(reached) AS group_id FROM reach GROUP BY customer_id
), sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS accounts, count(DISTINCT customer_unique_id) AS person_ids
    FROM members JOIN owners USING (customer_id) GROUP BY group_id
)
SELECT customer_id, group_id, accounts, person_ids FROM members JOIN sizes USING (group_id)
