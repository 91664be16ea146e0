-- uses: preset_ranges
-- The preset ranges and the custom range for which documents are published.
SELECT channel, dt_range, cutoff, latest_date AS last_day FROM preset_ranges
UNION ALL
SELECT unnest(['direct', 'distributor']), 'custom_date', DATE '2020-12-15', DATE '2021-01-15'
