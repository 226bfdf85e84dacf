WITH RECURSIVE uses AS (
    SELECT DISTINCT customerId AS customer_id, addressId AS address_id FROM raw_orders WHERE customerId IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS neighbour FROM uses a JOIN uses b USING (address_id)
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM uses
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (customer_id) WHERE origin < neighbour
), members AS (
    SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id
), sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_size, count(DISTINCT address_id) AS group_addresses
    FROM members JOIN uses USING (customer_id)
    GROUP BY group_id
)
SELECT customer_id, group_id, group_size, group_addresses FROM members JOIN sizes USING (group_id)
