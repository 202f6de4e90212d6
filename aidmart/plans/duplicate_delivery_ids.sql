-- Delivery lines whose id appeared on an earlier line, with the first line and the occurrence number.
WITH o AS (SELECT *, row_number() OVER (PARTITION BY coalesce(distribution_id, '') ORDER BY received_at, source_file, line_no) AS occ,
  first_value(source_file) OVER (PARTITION BY coalesce(distribution_id, '') ORDER BY received_at, source_file, line_no) AS fsf,
  first_value(line_no) OVER (PARTITION BY coalesce(distribution_id, '') ORDER BY received_at, source_file, line_no) AS fln
  FROM delivery_reports)
SELECT source_file, line_no, distribution_id, fsf AS first_source_file, fln AS first_line_no, CAST(occ AS INTEGER) AS occurrence FROM o WHERE occ > 1
