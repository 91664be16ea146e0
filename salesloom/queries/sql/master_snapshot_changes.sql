-- The differences between each snapshot and the one before it.
WITH customers AS (
    SELECT *, dense_rank() OVER (ORDER BY updated_date) AS n FROM customer_master
    QUALIFY row_id = max(row_id) OVER (PARTITION BY updated_date, channel, customer_id)
), compared AS (
    SELECT coalesce(b.n, a.n + 1) AS n, coalesce(b.channel, a.channel) AS channel,
           coalesce(b.customer_id, a.customer_id) AS customer_id,
           CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           [if(a.customer_name IS DISTINCT FROM b.customer_name, 'customer_name', NULL),
            if(a.customer_address IS DISTINCT FROM b.customer_address, 'customer_address', NULL),
            if(a.city IS DISTINCT FROM b.city, 'city', NULL),
            if(a.province IS DISTINCT FROM b.province, 'province', NULL),
            if(a.shop_type IS DISTINCT FROM b.shop_type, 'shop_type', NULL),
            if(a.contact_name IS DISTINCT FROM b.contact_name, 'contact_name', NULL)] AS differing,
           a.city AS old_city, b.city AS new_city
    FROM customers a FULL JOIN customers b
      ON b.n = a.n + 1 AND b.channel = a.channel AND b.customer_id = a.customer_id
)
SELECT updated_date, channel, customer_id, change_type,
       [c FOR c IN differing IF c IS NOT NULL AND change_type = 'changed'] AS changed_columns,
       old_city, new_city
FROM compared JOIN (SELECT DISTINCT n, updated_date FROM customers) USING (n)
WHERE n > 1 AND list_count(differing) > 0
