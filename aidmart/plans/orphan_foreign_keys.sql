-- Fact key values that point to no row of the referenced dimension.
  SELECT 'aid_distributions' AS fact_table, 'beneficiary_sk' AS fk_column, CAST(beneficiary_sk AS BIGINT) AS fk_value, CAST(COUNT(*) AS BIGINT) AS orphan_rows FROM aid_distributions WHERE beneficiary_sk IS NOT NULL AND beneficiary_sk NOT IN (SELECT beneficiary_sk FROM beneficiaries WHERE beneficiary_sk IS NOT NULL) GROUP BY beneficiary_sk UNION ALL
  SELECT 'aid_distributions' AS fact_table, 'location_sk' AS fk_column, CAST(location_sk AS BIGINT) AS fk_value, CAST(COUNT(*) AS BIGINT) AS orphan_rows FROM aid_distributions WHERE location_sk IS NOT NULL AND location_sk NOT IN (SELECT location_sk FROM camps WHERE location_sk IS NOT NULL) GROUP BY location_sk UNION ALL
  SELECT 'aid_distributions' AS fact_table, 'program_sk' AS fk_column, CAST(program_sk AS BIGINT) AS fk_value, CAST(COUNT(*) AS BIGINT) AS orphan_rows FROM aid_distributions WHERE program_sk IS NOT NULL AND program_sk NOT IN (SELECT program_sk FROM aid_programs WHERE program_sk IS NOT NULL) GROUP BY program_sk UNION ALL
  SELECT 'health_visits' AS fact_table, 'beneficiary_sk' AS fk_column, CAST(beneficiary_sk AS BIGINT) AS fk_value, CAST(COUNT(*) AS BIGINT) AS orphan_rows FROM health_visits WHERE beneficiary_sk IS NOT NULL AND beneficiary_sk NOT IN (SELECT beneficiary_sk FROM beneficiaries WHERE beneficiary_sk IS NOT NULL) GROUP BY beneficiary_sk UNION ALL
  SELECT 'health_visits' AS fact_table, 'location_sk' AS fk_column, CAST(location_sk AS BIGINT) AS fk_value, CAST(COUNT(*) AS BIGINT) AS orphan_rows FROM health_visits WHERE location_sk IS NOT NULL AND location_sk NOT IN (SELECT location_sk FROM camps WHERE location_sk IS NOT NULL) GROUP BY location_sk UNION ALL
  SELECT 'health_visits' AS fact_table, 'program_sk' AS fk_column, CAST(program_sk AS BIGINT) AS fk_value, CAST(COUNT(*) AS BIGINT) AS orphan_rows FROM health_visits WHERE program_sk IS NOT NULL AND program_sk NOT IN (SELECT program_sk FROM aid_programs WHERE program_sk IS NOT NULL) GROUP BY program_sk UNION ALL
  SELECT 'funding_records' AS fact_table, 'donor_sk' AS fk_column, CAST(donor_sk AS BIGINT) AS fk_value, CAST(COUNT(*) AS BIGINT) AS orphan_rows FROM funding_records WHERE donor_sk IS NOT NULL AND donor_sk NOT IN (SELECT donor_sk FROM donors WHERE donor_sk IS NOT NULL) GROUP BY donor_sk UNION ALL
  SELECT 'funding_records' AS fact_table, 'program_sk' AS fk_column, CAST(program_sk AS BIGINT) AS fk_value, CAST(COUNT(*) AS BIGINT) AS orphan_rows FROM funding_records WHERE program_sk IS NOT NULL AND program_sk NOT IN (SELECT program_sk FROM aid_programs WHERE program_sk IS NOT NULL) GROUP BY program_sk UNION ALL
  SELECT 'funding_records' AS fact_table, 'location_sk' AS fk_column, CAST(location_sk AS BIGINT) AS fk_value, CAST(COUNT(*) AS BIGINT) AS orphan_rows FROM funding_records WHERE location_sk IS NOT NULL AND location_sk NOT IN (SELECT location_sk FROM camps WHERE location_sk IS NOT NULL) GROUP BY location_sk
