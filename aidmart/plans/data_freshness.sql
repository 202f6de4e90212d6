-- Row count, latest load, its age in hours at 2025-01-01 and a 48-hour stale flag per fact table.
WITH s AS (
  SELECT 'aid_distributions' AS table_name, COUNT(*) AS row_count, MAX(inserted_at) AS last_loaded_at FROM aid_distributions
  UNION ALL SELECT 'health_visits', COUNT(*), MAX(inserted_at) FROM health_visits
  UNION ALL SELECT 'funding_records', COUNT(*), MAX(inserted_at) FROM funding_records
), a AS (
  SELECT *, CAST(epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(last_loaded_at) AS DOUBLE) / 3.6e9 AS age_hours FROM s
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, last_loaded_at, age_hours,
       (row_count = 0) OR coalesce(age_hours > 48, true) AS is_stale
FROM a
