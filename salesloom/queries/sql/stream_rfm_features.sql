-- uses: customer_figures
-- The four features of each customer, with its latest invoice.
SELECT * EXCLUDE (spend) FROM customer_figures
