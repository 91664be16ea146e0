-- uses: refreshed_customers
-- The uploaded customers with a doubtful address.
SELECT channel, customer_id, customer_name, city, customer_address, error_type
FROM refreshed_customers WHERE error_type <> 'No_Error'
