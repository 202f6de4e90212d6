-- Flag rate, unconfirmed beneficiaries and last load of the aid and health facts.
WITH a AS (
  SELECT 'aid_distributions' AS table_name, COUNT(*) AS total_records,
         SUM(CASE WHEN data_quality_flag THEN 1 ELSE 0 END) AS flagged_records,
         SUM(CASE WHEN beneficiary_confirmed = false THEN 1 ELSE 0 END) AS unconfirmed_beneficiaries,
         MAX(inserted_at) AS last_refresh
  FROM aid_distributions
), h AS (
  SELECT 'health_visits' AS table_name, COUNT(*) AS total_records,
         SUM(CASE WHEN data_quality_flag THEN 1 ELSE 0 END) AS flagged_records,
         CAST(NULL AS BIGINT) AS unconfirmed_beneficiaries, MAX(inserted_at) AS last_refresh
  FROM health_visits
), u AS (SELECT * FROM a UNION ALL SELECT * FROM h)
SELECT table_name, CAST(total_records AS BIGINT) AS total_records, CAST(flagged_records AS BIGINT) AS flagged_records,
       CASE WHEN total_records = 0 THEN NULL ELSE CAST((20000 * CAST(flagged_records AS HUGEINT) + total_records) // (2 * total_records) AS DOUBLE) / 100 END AS error_pct,
       CAST(unconfirmed_beneficiaries AS BIGINT) AS unconfirmed_beneficiaries, last_refresh
FROM u
