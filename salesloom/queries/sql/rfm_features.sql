-- uses: customer_figures
-- The four features of each customer.
SELECT * EXCLUDE (last_invoice, spend) FROM customer_figures
