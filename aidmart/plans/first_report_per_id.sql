-- The first line of each delivery id in file order.
WITH o AS (SELECT *, row_number() OVER (PARTITION BY coalesce(distribution_id, '') ORDER BY received_at, source_file, line_no) AS occ FROM delivery_reports)
SELECT distribution_id, source_file, line_no FROM o WHERE occ = 1
