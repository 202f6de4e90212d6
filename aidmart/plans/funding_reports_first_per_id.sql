-- The first line of each funding id in file order.
WITH o AS (SELECT *, row_number() OVER (PARTITION BY coalesce(funding_id, '') ORDER BY received_at, source_file, line_no) AS occ FROM funding_reports)
SELECT funding_id, source_file, line_no FROM o WHERE occ = 1
