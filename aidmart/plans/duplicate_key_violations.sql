-- Key values occurring in two or more rows.
  SELECT 'camps' AS table_name, 'location_sk' AS key_column, CAST(location_sk AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM camps WHERE location_sk IS NOT NULL GROUP BY location_sk HAVING COUNT(*) > 1 UNION ALL
  SELECT 'camps' AS table_name, 'location_id' AS key_column, CAST(location_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM camps WHERE location_id IS NOT NULL GROUP BY location_id HAVING COUNT(*) > 1 UNION ALL
  SELECT 'aid_programs' AS table_name, 'program_sk' AS key_column, CAST(program_sk AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM aid_programs WHERE program_sk IS NOT NULL GROUP BY program_sk HAVING COUNT(*) > 1 UNION ALL
  SELECT 'aid_programs' AS table_name, 'program_id' AS key_column, CAST(program_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM aid_programs WHERE program_id IS NOT NULL GROUP BY program_id HAVING COUNT(*) > 1 UNION ALL
  SELECT 'donors' AS table_name, 'donor_sk' AS key_column, CAST(donor_sk AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM donors WHERE donor_sk IS NOT NULL GROUP BY donor_sk HAVING COUNT(*) > 1 UNION ALL
  SELECT 'donors' AS table_name, 'donor_id' AS key_column, CAST(donor_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM donors WHERE donor_id IS NOT NULL GROUP BY donor_id HAVING COUNT(*) > 1 UNION ALL
  SELECT 'beneficiaries' AS table_name, 'beneficiary_sk' AS key_column, CAST(beneficiary_sk AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM beneficiaries WHERE beneficiary_sk IS NOT NULL GROUP BY beneficiary_sk HAVING COUNT(*) > 1 UNION ALL
  SELECT 'aid_distributions' AS table_name, 'distribution_sk' AS key_column, CAST(distribution_sk AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM aid_distributions WHERE distribution_sk IS NOT NULL GROUP BY distribution_sk HAVING COUNT(*) > 1 UNION ALL
  SELECT 'aid_distributions' AS table_name, 'distribution_id' AS key_column, CAST(distribution_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM aid_distributions WHERE distribution_id IS NOT NULL GROUP BY distribution_id HAVING COUNT(*) > 1 UNION ALL
  SELECT 'health_visits' AS table_name, 'health_sk' AS key_column, CAST(health_sk AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM health_visits WHERE health_sk IS NOT NULL GROUP BY health_sk HAVING COUNT(*) > 1 UNION ALL
  SELECT 'health_visits' AS table_name, 'health_id' AS key_column, CAST(health_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM health_visits WHERE health_id IS NOT NULL GROUP BY health_id HAVING COUNT(*) > 1 UNION ALL
  SELECT 'funding_records' AS table_name, 'funding_sk' AS key_column, CAST(funding_sk AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM funding_records WHERE funding_sk IS NOT NULL GROUP BY funding_sk HAVING COUNT(*) > 1 UNION ALL
  SELECT 'funding_records' AS table_name, 'funding_id' AS key_column, CAST(funding_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM funding_records WHERE funding_id IS NOT NULL GROUP BY funding_id HAVING COUNT(*) > 1
