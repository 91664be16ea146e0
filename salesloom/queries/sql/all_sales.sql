-- The stored sales of both channels.
SELECT 'direct' AS channel, * FROM sales_direct
UNION ALL BY NAME
SELECT 'distributor' AS channel, * FROM sales_distributor
