-- uses: routed_files
-- The rows below the header of both sheets of each customer workbook.
WITH sheets AS (
    SELECT file_id, lower(sheet) AS channel, row_no, cells,
           coalesce(
               min(row_no) FILTER (sheet = 'Distributor' AND cells[1] = 'Customer Number') OVER w,
               min(row_no) OVER w) AS header_row
    FROM report_grid JOIN routed_files USING (file_id)
    WHERE kind = 'master' AND sheet IN ('Direct', 'Distributor')
    WINDOW w AS (PARTITION BY file_id, sheet)
)
SELECT file_id, channel, row_no,
       CASE WHEN channel = 'direct' THEN cells[1]
            WHEN contains(cells[2], '(')
                THEN nullif(regexp_extract(cells[2], '[\pL\pN_]+[\p{Nd}-][\pL\pN_]+'), '')
            ELSE cells[2] END AS customer_id,
       @upper(cells[2]) AS customer_name, @upper(cells[3]) AS customer_address,
       @upper(cells[4]) AS city, @upper(cells[5]) AS province,
       @upper(cells[6]) AS shop_type, @upper(cells[7]) AS contact_name
FROM sheets
WHERE row_no > header_row AND list_count(cells) > 0
