-- uses: refreshed_customers, current_buyers
-- The city of each buyer once the run has refreshed the master.
SELECT channel, if(channel = 'direct', customer_id, customer_name) AS buyer, city
FROM refreshed_customers
QUALIFY row_number() OVER (PARTITION BY channel, buyer ORDER BY file_id DESC, row_no DESC) = 1
UNION ALL
SELECT channel, buyer, city FROM current_buyers
WHERE wins AND NOT EXISTS (SELECT 1 FROM refreshed_customers)
