-- NULL count of every column the schema declares NOT NULL.
  SELECT 'camps' AS table_name, 'location_sk' AS column_name, CAST(COUNT(*) FILTER (WHERE location_sk IS NULL) AS BIGINT) AS null_rows FROM camps UNION ALL
  SELECT 'camps' AS table_name, 'location_id' AS column_name, CAST(COUNT(*) FILTER (WHERE location_id IS NULL) AS BIGINT) AS null_rows FROM camps UNION ALL
  SELECT 'camps' AS table_name, 'camp_name' AS column_name, CAST(COUNT(*) FILTER (WHERE camp_name IS NULL) AS BIGINT) AS null_rows FROM camps UNION ALL
  SELECT 'camps' AS table_name, 'country' AS column_name, CAST(COUNT(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_rows FROM camps UNION ALL
  SELECT 'aid_programs' AS table_name, 'program_sk' AS column_name, CAST(COUNT(*) FILTER (WHERE program_sk IS NULL) AS BIGINT) AS null_rows FROM aid_programs UNION ALL
  SELECT 'aid_programs' AS table_name, 'program_id' AS column_name, CAST(COUNT(*) FILTER (WHERE program_id IS NULL) AS BIGINT) AS null_rows FROM aid_programs UNION ALL
  SELECT 'aid_programs' AS table_name, 'program_name' AS column_name, CAST(COUNT(*) FILTER (WHERE program_name IS NULL) AS BIGINT) AS null_rows FROM aid_programs UNION ALL
  SELECT 'donors' AS table_name, 'donor_sk' AS column_name, CAST(COUNT(*) FILTER (WHERE donor_sk IS NULL) AS BIGINT) AS null_rows FROM donors UNION ALL
  SELECT 'donors' AS table_name, 'donor_id' AS column_name, CAST(COUNT(*) FILTER (WHERE donor_id IS NULL) AS BIGINT) AS null_rows FROM donors UNION ALL
  SELECT 'donors' AS table_name, 'donor_name' AS column_name, CAST(COUNT(*) FILTER (WHERE donor_name IS NULL) AS BIGINT) AS null_rows FROM donors UNION ALL
  SELECT 'beneficiaries' AS table_name, 'beneficiary_sk' AS column_name, CAST(COUNT(*) FILTER (WHERE beneficiary_sk IS NULL) AS BIGINT) AS null_rows FROM beneficiaries UNION ALL
  SELECT 'beneficiaries' AS table_name, 'beneficiary_id' AS column_name, CAST(COUNT(*) FILTER (WHERE beneficiary_id IS NULL) AS BIGINT) AS null_rows FROM beneficiaries UNION ALL
  SELECT 'beneficiaries' AS table_name, 'scd_start_date' AS column_name, CAST(COUNT(*) FILTER (WHERE scd_start_date IS NULL) AS BIGINT) AS null_rows FROM beneficiaries UNION ALL
  SELECT 'beneficiaries' AS table_name, 'scd_end_date' AS column_name, CAST(COUNT(*) FILTER (WHERE scd_end_date IS NULL) AS BIGINT) AS null_rows FROM beneficiaries UNION ALL
  SELECT 'beneficiaries' AS table_name, 'is_current' AS column_name, CAST(COUNT(*) FILTER (WHERE is_current IS NULL) AS BIGINT) AS null_rows FROM beneficiaries UNION ALL
  SELECT 'aid_distributions' AS table_name, 'distribution_sk' AS column_name, CAST(COUNT(*) FILTER (WHERE distribution_sk IS NULL) AS BIGINT) AS null_rows FROM aid_distributions UNION ALL
  SELECT 'aid_distributions' AS table_name, 'distribution_id' AS column_name, CAST(COUNT(*) FILTER (WHERE distribution_id IS NULL) AS BIGINT) AS null_rows FROM aid_distributions UNION ALL
  SELECT 'aid_distributions' AS table_name, 'beneficiary_sk' AS column_name, CAST(COUNT(*) FILTER (WHERE beneficiary_sk IS NULL) AS BIGINT) AS null_rows FROM aid_distributions UNION ALL
  SELECT 'aid_distributions' AS table_name, 'location_sk' AS column_name, CAST(COUNT(*) FILTER (WHERE location_sk IS NULL) AS BIGINT) AS null_rows FROM aid_distributions UNION ALL
  SELECT 'aid_distributions' AS table_name, 'program_sk' AS column_name, CAST(COUNT(*) FILTER (WHERE program_sk IS NULL) AS BIGINT) AS null_rows FROM aid_distributions UNION ALL
  SELECT 'health_visits' AS table_name, 'health_sk' AS column_name, CAST(COUNT(*) FILTER (WHERE health_sk IS NULL) AS BIGINT) AS null_rows FROM health_visits UNION ALL
  SELECT 'health_visits' AS table_name, 'health_id' AS column_name, CAST(COUNT(*) FILTER (WHERE health_id IS NULL) AS BIGINT) AS null_rows FROM health_visits UNION ALL
  SELECT 'health_visits' AS table_name, 'beneficiary_sk' AS column_name, CAST(COUNT(*) FILTER (WHERE beneficiary_sk IS NULL) AS BIGINT) AS null_rows FROM health_visits UNION ALL
  SELECT 'health_visits' AS table_name, 'location_sk' AS column_name, CAST(COUNT(*) FILTER (WHERE location_sk IS NULL) AS BIGINT) AS null_rows FROM health_visits UNION ALL
  SELECT 'health_visits' AS table_name, 'program_sk' AS column_name, CAST(COUNT(*) FILTER (WHERE program_sk IS NULL) AS BIGINT) AS null_rows FROM health_visits UNION ALL
  SELECT 'funding_records' AS table_name, 'funding_sk' AS column_name, CAST(COUNT(*) FILTER (WHERE funding_sk IS NULL) AS BIGINT) AS null_rows FROM funding_records UNION ALL
  SELECT 'funding_records' AS table_name, 'funding_id' AS column_name, CAST(COUNT(*) FILTER (WHERE funding_id IS NULL) AS BIGINT) AS null_rows FROM funding_records UNION ALL
  SELECT 'funding_records' AS table_name, 'donor_sk' AS column_name, CAST(COUNT(*) FILTER (WHERE donor_sk IS NULL) AS BIGINT) AS null_rows FROM funding_records UNION ALL
  SELECT 'funding_records' AS table_name, 'program_sk' AS column_name, CAST(COUNT(*) FILTER (WHERE program_sk IS NULL) AS BIGINT) AS null_rows FROM funding_records UNION ALL
  SELECT 'funding_records' AS table_name, 'location_sk' AS column_name, CAST(COUNT(*) FILTER (WHERE location_sk IS NULL) AS BIGINT) AS null_rows FROM funding_records
