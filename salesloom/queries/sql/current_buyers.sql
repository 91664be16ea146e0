-- uses: latest_master_snapshot
-- The rows of the list in force, with the key that sales find them by.
SELECT *, if(channel = 'direct', customer_id, customer_name) AS buyer,
       row_id = max(row_id) OVER (PARTITION BY channel, buyer) AS wins
FROM latest_master_snapshot
WHERE channel IN ('direct', 'distributor')
