-- uses: monthly_lines
-- The revenue and colour of each month.
SELECT channel, month_start, label, @sum(amount_million)::DOUBLE AS amount_million,
       ['#032762', '#064181', '#0b5ea3', '#367dc6', '#609ee9', '#7db0f0', '#b1d0f6']
           [(row_number() OVER (PARTITION BY channel ORDER BY month_start) - 1) % 7 + 1] AS color
FROM monthly_lines GROUP BY channel, month_start, label
