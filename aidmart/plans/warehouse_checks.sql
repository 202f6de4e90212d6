-- One violation count per check, table and column.
WITH v AS (
  SELECT 'not_null' AS check_name, 'camps' AS table_name, 'location_sk' AS column_name, COUNT(*) FILTER (WHERE location_sk IS NULL) AS violations FROM camps UNION ALL
  SELECT 'not_null' AS check_name, 'camps' AS table_name, 'location_id' AS column_name, COUNT(*) FILTER (WHERE location_id IS NULL) AS violations FROM camps UNION ALL
  SELECT 'not_null' AS check_name, 'camps' AS table_name, 'camp_name' AS column_name, COUNT(*) FILTER (WHERE camp_name IS NULL) AS violations FROM camps UNION ALL
  SELECT 'not_null' AS check_name, 'camps' AS table_name, 'country' AS column_name, COUNT(*) FILTER (WHERE country IS NULL) AS violations FROM camps UNION ALL
  SELECT 'not_null' AS check_name, 'aid_programs' AS table_name, 'program_sk' AS column_name, COUNT(*) FILTER (WHERE program_sk IS NULL) AS violations FROM aid_programs UNION ALL
  SELECT 'not_null' AS check_name, 'aid_programs' AS table_name, 'program_id' AS column_name, COUNT(*) FILTER (WHERE program_id IS NULL) AS violations FROM aid_programs UNION ALL
  SELECT 'not_null' AS check_name, 'aid_programs' AS table_name, 'program_name' AS column_name, COUNT(*) FILTER (WHERE program_name IS NULL) AS violations FROM aid_programs UNION ALL
  SELECT 'not_null' AS check_name, 'donors' AS table_name, 'donor_sk' AS column_name, COUNT(*) FILTER (WHERE donor_sk IS NULL) AS violations FROM donors UNION ALL
  SELECT 'not_null' AS check_name, 'donors' AS table_name, 'donor_id' AS column_name, COUNT(*) FILTER (WHERE donor_id IS NULL) AS violations FROM donors UNION ALL
  SELECT 'not_null' AS check_name, 'donors' AS table_name, 'donor_name' AS column_name, COUNT(*) FILTER (WHERE donor_name IS NULL) AS violations FROM donors UNION ALL
  SELECT 'not_null' AS check_name, 'beneficiaries' AS table_name, 'beneficiary_sk' AS column_name, COUNT(*) FILTER (WHERE beneficiary_sk IS NULL) AS violations FROM beneficiaries UNION ALL
  SELECT 'not_null' AS check_name, 'beneficiaries' AS table_name, 'beneficiary_id' AS column_name, COUNT(*) FILTER (WHERE beneficiary_id IS NULL) AS violations FROM beneficiaries UNION ALL
  SELECT 'not_null' AS check_name, 'beneficiaries' AS table_name, 'scd_start_date' AS column_name, COUNT(*) FILTER (WHERE scd_start_date IS NULL) AS violations FROM beneficiaries UNION ALL
  SELECT 'not_null' AS check_name, 'beneficiaries' AS table_name, 'scd_end_date' AS column_name, COUNT(*) FILTER (WHERE scd_end_date IS NULL) AS violations FROM beneficiaries UNION ALL
  SELECT 'not_null' AS check_name, 'beneficiaries' AS table_name, 'is_current' AS column_name, COUNT(*) FILTER (WHERE is_current IS NULL) AS violations FROM beneficiaries UNION ALL
  SELECT 'not_null' AS check_name, 'aid_distributions' AS table_name, 'distribution_sk' AS column_name, COUNT(*) FILTER (WHERE distribution_sk IS NULL) AS violations FROM aid_distributions UNION ALL
  SELECT 'not_null' AS check_name, 'aid_distributions' AS table_name, 'distribution_id' AS column_name, COUNT(*) FILTER (WHERE distribution_id IS NULL) AS violations FROM aid_distributions UNION ALL
  SELECT 'not_null' AS check_name, 'aid_distributions' AS table_name, 'beneficiary_sk' AS column_name, COUNT(*) FILTER (WHERE beneficiary_sk IS NULL) AS violations FROM aid_distributions UNION ALL
  SELECT 'not_null' AS check_name, 'aid_distributions' AS table_name, 'location_sk' AS column_name, COUNT(*) FILTER (WHERE location_sk IS NULL) AS violations FROM aid_distributions UNION ALL
  SELECT 'not_null' AS check_name, 'aid_distributions' AS table_name, 'program_sk' AS column_name, COUNT(*) FILTER (WHERE program_sk IS NULL) AS violations FROM aid_distributions UNION ALL
  SELECT 'not_null' AS check_name, 'health_visits' AS table_name, 'health_sk' AS column_name, COUNT(*) FILTER (WHERE health_sk IS NULL) AS violations FROM health_visits UNION ALL
  SELECT 'not_null' AS check_name, 'health_visits' AS table_name, 'health_id' AS column_name, COUNT(*) FILTER (WHERE health_id IS NULL) AS violations FROM health_visits UNION ALL
  SELECT 'not_null' AS check_name, 'health_visits' AS table_name, 'beneficiary_sk' AS column_name, COUNT(*) FILTER (WHERE beneficiary_sk IS NULL) AS violations FROM health_visits UNION ALL
  SELECT 'not_null' AS check_name, 'health_visits' AS table_name, 'location_sk' AS column_name, COUNT(*) FILTER (WHERE location_sk IS NULL) AS violations FROM health_visits UNION ALL
  SELECT 'not_null' AS check_name, 'health_visits' AS table_name, 'program_sk' AS column_name, COUNT(*) FILTER (WHERE program_sk IS NULL) AS violations FROM health_visits UNION ALL
  SELECT 'not_null' AS check_name, 'funding_records' AS table_name, 'funding_sk' AS column_name, COUNT(*) FILTER (WHERE funding_sk IS NULL) AS violations FROM funding_records UNION ALL
  SELECT 'not_null' AS check_name, 'funding_records' AS table_name, 'funding_id' AS column_name, COUNT(*) FILTER (WHERE funding_id IS NULL) AS violations FROM funding_records UNION ALL
  SELECT 'not_null' AS check_name, 'funding_records' AS table_name, 'donor_sk' AS column_name, COUNT(*) FILTER (WHERE donor_sk IS NULL) AS violations FROM funding_records UNION ALL
  SELECT 'not_null' AS check_name, 'funding_records' AS table_name, 'program_sk' AS column_name, COUNT(*) FILTER (WHERE program_sk IS NULL) AS violations FROM funding_records UNION ALL
  SELECT 'not_null' AS check_name, 'funding_records' AS table_name, 'location_sk' AS column_name, COUNT(*) FILTER (WHERE location_sk IS NULL) AS violations FROM funding_records UNION ALL
  SELECT 'unique', 'camps', 'location_sk', coalesce((SELECT SUM(n - 1) FROM (SELECT COUNT(*) AS n FROM camps WHERE location_sk IS NOT NULL GROUP BY location_sk)), 0)  UNION ALL
  SELECT 'unique', 'camps', 'location_id', coalesce((SELECT SUM(n - 1) FROM (SELECT COUNT(*) AS n FROM camps WHERE location_id IS NOT NULL GROUP BY location_id)), 0)  UNION ALL
  SELECT 'unique', 'aid_programs', 'program_sk', coalesce((SELECT SUM(n - 1) FROM (SELECT COUNT(*) AS n FROM aid_programs WHERE program_sk IS NOT NULL GROUP BY program_sk)), 0)  UNION ALL
  SELECT 'unique', 'aid_programs', 'program_id', coalesce((SELECT SUM(n - 1) FROM (SELECT COUNT(*) AS n FROM aid_programs WHERE program_id IS NOT NULL GROUP BY program_id)), 0)  UNION ALL
  SELECT 'unique', 'donors', 'donor_sk', coalesce((SELECT SUM(n - 1) FROM (SELECT COUNT(*) AS n FROM donors WHERE donor_sk IS NOT NULL GROUP BY donor_sk)), 0)  UNION ALL
  SELECT 'unique', 'donors', 'donor_id', coalesce((SELECT SUM(n - 1) FROM (SELECT COUNT(*) AS n FROM donors WHERE donor_id IS NOT NULL GROUP BY donor_id)), 0)  UNION ALL
  SELECT 'unique', 'beneficiaries', 'beneficiary_sk', coalesce((SELECT SUM(n - 1) FROM (SELECT COUNT(*) AS n FROM beneficiaries WHERE beneficiary_sk IS NOT NULL GROUP BY beneficiary_sk)), 0)  UNION ALL
  SELECT 'unique', 'aid_distributions', 'distribution_sk', coalesce((SELECT SUM(n - 1) FROM (SELECT COUNT(*) AS n FROM aid_distributions WHERE distribution_sk IS NOT NULL GROUP BY distribution_sk)), 0)  UNION ALL
  SELECT 'unique', 'aid_distributions', 'distribution_id', coalesce((SELECT SUM(n - 1) FROM (SELECT COUNT(*) AS n FROM aid_distributions WHERE distribution_id IS NOT NULL GROUP BY distribution_id)), 0)  UNION ALL
  SELECT 'unique', 'health_visits', 'health_sk', coalesce((SELECT SUM(n - 1) FROM (SELECT COUNT(*) AS n FROM health_visits WHERE health_sk IS NOT NULL GROUP BY health_sk)), 0)  UNION ALL
  SELECT 'unique', 'health_visits', 'health_id', coalesce((SELECT SUM(n - 1) FROM (SELECT COUNT(*) AS n FROM health_visits WHERE health_id IS NOT NULL GROUP BY health_id)), 0)  UNION ALL
  SELECT 'unique', 'funding_records', 'funding_sk', coalesce((SELECT SUM(n - 1) FROM (SELECT COUNT(*) AS n FROM funding_records WHERE funding_sk IS NOT NULL GROUP BY funding_sk)), 0)  UNION ALL
  SELECT 'unique', 'funding_records', 'funding_id', coalesce((SELECT SUM(n - 1) FROM (SELECT COUNT(*) AS n FROM funding_records WHERE funding_id IS NOT NULL GROUP BY funding_id)), 0)  UNION ALL
  SELECT 'foreign_key', 'aid_distributions', 'beneficiary_sk', COUNT(*) FILTER (WHERE beneficiary_sk IS NOT NULL AND beneficiary_sk NOT IN (SELECT beneficiary_sk FROM beneficiaries WHERE beneficiary_sk IS NOT NULL)) FROM aid_distributions UNION ALL
  SELECT 'foreign_key', 'aid_distributions', 'location_sk', COUNT(*) FILTER (WHERE location_sk IS NOT NULL AND location_sk NOT IN (SELECT location_sk FROM camps WHERE location_sk IS NOT NULL)) FROM aid_distributions UNION ALL
  SELECT 'foreign_key', 'aid_distributions', 'program_sk', COUNT(*) FILTER (WHERE program_sk IS NOT NULL AND program_sk NOT IN (SELECT program_sk FROM aid_programs WHERE program_sk IS NOT NULL)) FROM aid_distributions UNION ALL
  SELECT 'foreign_key', 'health_visits', 'beneficiary_sk', COUNT(*) FILTER (WHERE beneficiary_sk IS NOT NULL AND beneficiary_sk NOT IN (SELECT beneficiary_sk FROM beneficiaries WHERE beneficiary_sk IS NOT NULL)) FROM health_visits UNION ALL
  SELECT 'foreign_key', 'health_visits', 'location_sk', COUNT(*) FILTER (WHERE location_sk IS NOT NULL AND location_sk NOT IN (SELECT location_sk FROM camps WHERE location_sk IS NOT NULL)) FROM health_visits UNION ALL
  SELECT 'foreign_key', 'health_visits', 'program_sk', COUNT(*) FILTER (WHERE program_sk IS NOT NULL AND program_sk NOT IN (SELECT program_sk FROM aid_programs WHERE program_sk IS NOT NULL)) FROM health_visits UNION ALL
  SELECT 'foreign_key', 'funding_records', 'donor_sk', COUNT(*) FILTER (WHERE donor_sk IS NOT NULL AND donor_sk NOT IN (SELECT donor_sk FROM donors WHERE donor_sk IS NOT NULL)) FROM funding_records UNION ALL
  SELECT 'foreign_key', 'funding_records', 'program_sk', COUNT(*) FILTER (WHERE program_sk IS NOT NULL AND program_sk NOT IN (SELECT program_sk FROM aid_programs WHERE program_sk IS NOT NULL)) FROM funding_records UNION ALL
  SELECT 'foreign_key', 'funding_records', 'location_sk', COUNT(*) FILTER (WHERE location_sk IS NOT NULL AND location_sk NOT IN (SELECT location_sk FROM camps WHERE location_sk IS NOT NULL)) FROM funding_records UNION ALL
  SELECT 'too_long', 'aid_distributions', 'distribution_id', COUNT(*) FILTER (WHERE length(distribution_id) > 20) FROM aid_distributions UNION ALL
  SELECT 'too_long', 'aid_distributions', 'aid_type', COUNT(*) FILTER (WHERE length(aid_type) > 100) FROM aid_distributions UNION ALL
  SELECT 'too_long', 'aid_distributions', 'delivery_status', COUNT(*) FILTER (WHERE length(delivery_status) > 50) FROM aid_distributions UNION ALL
  SELECT 'too_long', 'aid_distributions', 'transport_mode', COUNT(*) FILTER (WHERE length(transport_mode) > 50) FROM aid_distributions UNION ALL
  SELECT 'too_long', 'aid_distributions', 'distribution_point', COUNT(*) FILTER (WHERE length(distribution_point) > 20) FROM aid_distributions UNION ALL
  SELECT 'too_long', 'aid_distributions', 'staff_id', COUNT(*) FILTER (WHERE length(staff_id) > 20) FROM aid_distributions UNION ALL
  SELECT 'too_long', 'aid_distributions', 'verification_method', COUNT(*) FILTER (WHERE length(verification_method) > 50) FROM aid_distributions UNION ALL
  SELECT 'too_long', 'aid_distributions', 'notes', COUNT(*) FILTER (WHERE length(notes) > 500) FROM aid_distributions UNION ALL
  SELECT 'too_long', 'beneficiaries', 'beneficiary_id', COUNT(*) FILTER (WHERE length(beneficiary_id) > 20) FROM beneficiaries UNION ALL
  SELECT 'too_long', 'beneficiaries', 'household_id', COUNT(*) FILTER (WHERE length(household_id) > 20) FROM beneficiaries UNION ALL
  SELECT 'too_long', 'beneficiaries', 'first_name', COUNT(*) FILTER (WHERE length(first_name) > 100) FROM beneficiaries UNION ALL
  SELECT 'too_long', 'beneficiaries', 'last_name', COUNT(*) FILTER (WHERE length(last_name) > 100) FROM beneficiaries UNION ALL
  SELECT 'too_long', 'beneficiaries', 'gender', COUNT(*) FILTER (WHERE length(gender) > 10) FROM beneficiaries UNION ALL
  SELECT 'too_long', 'beneficiaries', 'nationality', COUNT(*) FILTER (WHERE length(nationality) > 100) FROM beneficiaries UNION ALL
  SELECT 'too_long', 'beneficiaries', 'vulnerability_status', COUNT(*) FILTER (WHERE length(vulnerability_status) > 50) FROM beneficiaries UNION ALL
  SELECT 'too_long', 'beneficiaries', 'program_enrolled', COUNT(*) FILTER (WHERE length(program_enrolled) > 100) FROM beneficiaries UNION ALL
  SELECT 'too_long', 'beneficiaries', 'record_status', COUNT(*) FILTER (WHERE length(record_status) > 20) FROM beneficiaries UNION ALL
  SELECT 'too_long', 'beneficiaries', 'notes', COUNT(*) FILTER (WHERE length(notes) > 500) FROM beneficiaries
)
SELECT check_name, table_name, column_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM v
