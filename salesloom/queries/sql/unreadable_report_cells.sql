-- uses: direct_pairs, distributor_pairs
-- The quantity and amount cells that hold text.
WITH pairs AS (
    SELECT 'direct' AS channel, * FROM direct_pairs
    UNION ALL BY NAME SELECT 'distributor' AS channel, * FROM distributor_pairs
), cells AS (
    SELECT file_id, row_no, col_no, 'qty_packs' AS measure, channel, heading, qty_text AS cell_text
    FROM pairs
    UNION ALL SELECT file_id, row_no, col_no + 1, 'amount', channel, heading, amount_text FROM pairs
)
SELECT * FROM cells WHERE @number_or_zero(cell_text) IS NULL
