-- uses: all_sales, current_buyers
-- The buyers in the history that the list in force lacks.
WITH buyers AS (
    SELECT channel, if(channel = 'direct', customer_id, customer_name) AS buyer,
           count(*) AS line_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
           min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice
    FROM all_sales WHERE buyer IS NOT NULL GROUP BY ALL
)
SELECT *, EXISTS (
           SELECT 1 FROM customer_master m
           WHERE m.channel = b.channel
             AND b.buyer = if(m.channel = 'direct', customer_id, customer_name)) AS listed_before
FROM buyers b ANTI JOIN current_buyers USING (channel, buyer)
