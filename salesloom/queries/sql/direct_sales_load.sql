-- uses: loaded_sales
-- The rows appended to the direct sales.
SELECT * EXCLUDE (channel) FROM loaded_sales WHERE channel = 'direct'
