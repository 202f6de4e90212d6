-- Count and share of missing values (NULL, or blank text) per table and column.
WITH m AS (
  SELECT 'camps' AS table_name, 'location_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "location_sk" IS NULL) AS missing_rows FROM camps
  UNION ALL SELECT 'camps' AS table_name, 'location_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "location_id" IS NULL OR regexp_matches("location_id", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM camps
  UNION ALL SELECT 'camps' AS table_name, 'camp_name' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "camp_name" IS NULL OR regexp_matches("camp_name", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM camps
  UNION ALL SELECT 'camps' AS table_name, 'district' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "district" IS NULL OR regexp_matches("district", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM camps
  UNION ALL SELECT 'camps' AS table_name, 'country' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "country" IS NULL OR regexp_matches("country", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM camps
  UNION ALL SELECT 'camps' AS table_name, 'region' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "region" IS NULL OR regexp_matches("region", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM camps
  UNION ALL SELECT 'camps' AS table_name, 'location_type' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "location_type" IS NULL OR regexp_matches("location_type", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM camps
  UNION ALL SELECT 'camps' AS table_name, 'latitude' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "latitude" IS NULL) AS missing_rows FROM camps
  UNION ALL SELECT 'camps' AS table_name, 'longitude' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "longitude" IS NULL) AS missing_rows FROM camps
  UNION ALL SELECT 'camps' AS table_name, 'population_density_million' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "population_density_million" IS NULL) AS missing_rows FROM camps
  UNION ALL SELECT 'camps' AS table_name, 'has_health_facility' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "has_health_facility" IS NULL) AS missing_rows FROM camps
  UNION ALL SELECT 'camps' AS table_name, 'has_school' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "has_school" IS NULL) AS missing_rows FROM camps
  UNION ALL SELECT 'camps' AS table_name, 'water_access_pct' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "water_access_pct" IS NULL) AS missing_rows FROM camps
  UNION ALL SELECT 'camps' AS table_name, 'electricity_pct' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "electricity_pct" IS NULL) AS missing_rows FROM camps
  UNION ALL SELECT 'camps' AS table_name, 'road_condition' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "road_condition" IS NULL OR regexp_matches("road_condition", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM camps
  UNION ALL SELECT 'aid_programs' AS table_name, 'program_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "program_sk" IS NULL) AS missing_rows FROM aid_programs
  UNION ALL SELECT 'aid_programs' AS table_name, 'program_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "program_id" IS NULL OR regexp_matches("program_id", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM aid_programs
  UNION ALL SELECT 'aid_programs' AS table_name, 'program_name' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "program_name" IS NULL OR regexp_matches("program_name", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM aid_programs
  UNION ALL SELECT 'aid_programs' AS table_name, 'sector' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "sector" IS NULL OR regexp_matches("sector", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM aid_programs
  UNION ALL SELECT 'aid_programs' AS table_name, 'objective' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "objective" IS NULL OR regexp_matches("objective", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM aid_programs
  UNION ALL SELECT 'aid_programs' AS table_name, 'implementing_partner' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "implementing_partner" IS NULL OR regexp_matches("implementing_partner", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM aid_programs
  UNION ALL SELECT 'aid_programs' AS table_name, 'status' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "status" IS NULL OR regexp_matches("status", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM aid_programs
  UNION ALL SELECT 'aid_programs' AS table_name, 'reporting_cycle' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "reporting_cycle" IS NULL OR regexp_matches("reporting_cycle", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM aid_programs
  UNION ALL SELECT 'aid_programs' AS table_name, 'budget_usd' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "budget_usd" IS NULL) AS missing_rows FROM aid_programs
  UNION ALL SELECT 'aid_programs' AS table_name, 'target_beneficiaries' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "target_beneficiaries" IS NULL) AS missing_rows FROM aid_programs
  UNION ALL SELECT 'donors' AS table_name, 'donor_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "donor_sk" IS NULL) AS missing_rows FROM donors
  UNION ALL SELECT 'donors' AS table_name, 'donor_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "donor_id" IS NULL OR regexp_matches("donor_id", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM donors
  UNION ALL SELECT 'donors' AS table_name, 'donor_name' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "donor_name" IS NULL OR regexp_matches("donor_name", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM donors
  UNION ALL SELECT 'donors' AS table_name, 'donor_country' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "donor_country" IS NULL OR regexp_matches("donor_country", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM donors
  UNION ALL SELECT 'donors' AS table_name, 'donor_type' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "donor_type" IS NULL OR regexp_matches("donor_type", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM donors
  UNION ALL SELECT 'donors' AS table_name, 'donor_category' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "donor_category" IS NULL OR regexp_matches("donor_category", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM donors
  UNION ALL SELECT 'donors' AS table_name, 'min_grant_usd' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "min_grant_usd" IS NULL) AS missing_rows FROM donors
  UNION ALL SELECT 'donors' AS table_name, 'max_grant_usd' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "max_grant_usd" IS NULL) AS missing_rows FROM donors
  UNION ALL SELECT 'donors' AS table_name, 'funding_type' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "funding_type" IS NULL OR regexp_matches("funding_type", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM donors
  UNION ALL SELECT 'donors' AS table_name, 'reporting_requirement' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "reporting_requirement" IS NULL OR regexp_matches("reporting_requirement", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM donors
  UNION ALL SELECT 'donors' AS table_name, 'relationship_since' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "relationship_since" IS NULL) AS missing_rows FROM donors
  UNION ALL SELECT 'beneficiaries' AS table_name, 'beneficiary_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "beneficiary_sk" IS NULL) AS missing_rows FROM beneficiaries
  UNION ALL SELECT 'beneficiaries' AS table_name, 'beneficiary_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "beneficiary_id" IS NULL OR regexp_matches("beneficiary_id", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiaries
  UNION ALL SELECT 'beneficiaries' AS table_name, 'household_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "household_id" IS NULL OR regexp_matches("household_id", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiaries
  UNION ALL SELECT 'beneficiaries' AS table_name, 'first_name' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "first_name" IS NULL OR regexp_matches("first_name", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiaries
  UNION ALL SELECT 'beneficiaries' AS table_name, 'last_name' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "last_name" IS NULL OR regexp_matches("last_name", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiaries
  UNION ALL SELECT 'beneficiaries' AS table_name, 'gender' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "gender" IS NULL OR regexp_matches("gender", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiaries
  UNION ALL SELECT 'beneficiaries' AS table_name, 'date_of_birth' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "date_of_birth" IS NULL) AS missing_rows FROM beneficiaries
  UNION ALL SELECT 'beneficiaries' AS table_name, 'nationality' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "nationality" IS NULL OR regexp_matches("nationality", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiaries
  UNION ALL SELECT 'beneficiaries' AS table_name, 'vulnerability_status' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "vulnerability_status" IS NULL OR regexp_matches("vulnerability_status", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiaries
  UNION ALL SELECT 'beneficiaries' AS table_name, 'household_size' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "household_size" IS NULL) AS missing_rows FROM beneficiaries
  UNION ALL SELECT 'beneficiaries' AS table_name, 'program_enrolled' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "program_enrolled" IS NULL OR regexp_matches("program_enrolled", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiaries
  UNION ALL SELECT 'beneficiaries' AS table_name, 'registration_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "registration_date" IS NULL) AS missing_rows FROM beneficiaries
  UNION ALL SELECT 'beneficiaries' AS table_name, 'scd_start_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "scd_start_date" IS NULL) AS missing_rows FROM beneficiaries
  UNION ALL SELECT 'beneficiaries' AS table_name, 'scd_end_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "scd_end_date" IS NULL) AS missing_rows FROM beneficiaries
  UNION ALL SELECT 'beneficiaries' AS table_name, 'is_current' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "is_current" IS NULL) AS missing_rows FROM beneficiaries
  UNION ALL SELECT 'beneficiaries' AS table_name, 'record_status' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "record_status" IS NULL OR regexp_matches("record_status", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiaries
  UNION ALL SELECT 'beneficiaries' AS table_name, 'biometric_verified' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "biometric_verified" IS NULL) AS missing_rows FROM beneficiaries
  UNION ALL SELECT 'beneficiaries' AS table_name, 'protection_flag' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "protection_flag" IS NULL) AS missing_rows FROM beneficiaries
  UNION ALL SELECT 'beneficiaries' AS table_name, 'notes' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "notes" IS NULL OR regexp_matches("notes", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiaries
  UNION ALL SELECT 'aid_distributions' AS table_name, 'distribution_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "distribution_sk" IS NULL) AS missing_rows FROM aid_distributions
  UNION ALL SELECT 'aid_distributions' AS table_name, 'distribution_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "distribution_id" IS NULL OR regexp_matches("distribution_id", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM aid_distributions
  UNION ALL SELECT 'aid_distributions' AS table_name, 'beneficiary_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "beneficiary_sk" IS NULL) AS missing_rows FROM aid_distributions
  UNION ALL SELECT 'aid_distributions' AS table_name, 'location_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "location_sk" IS NULL) AS missing_rows FROM aid_distributions
  UNION ALL SELECT 'aid_distributions' AS table_name, 'program_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "program_sk" IS NULL) AS missing_rows FROM aid_distributions
  UNION ALL SELECT 'aid_distributions' AS table_name, 'aid_type' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "aid_type" IS NULL OR regexp_matches("aid_type", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM aid_distributions
  UNION ALL SELECT 'aid_distributions' AS table_name, 'quantity_distributed' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "quantity_distributed" IS NULL) AS missing_rows FROM aid_distributions
  UNION ALL SELECT 'aid_distributions' AS table_name, 'total_cost_usd' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "total_cost_usd" IS NULL) AS missing_rows FROM aid_distributions
  UNION ALL SELECT 'aid_distributions' AS table_name, 'planned_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "planned_date" IS NULL) AS missing_rows FROM aid_distributions
  UNION ALL SELECT 'aid_distributions' AS table_name, 'actual_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "actual_date" IS NULL) AS missing_rows FROM aid_distributions
  UNION ALL SELECT 'aid_distributions' AS table_name, 'delivery_status' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "delivery_status" IS NULL OR regexp_matches("delivery_status", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM aid_distributions
  UNION ALL SELECT 'aid_distributions' AS table_name, 'transport_mode' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "transport_mode" IS NULL OR regexp_matches("transport_mode", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM aid_distributions
  UNION ALL SELECT 'aid_distributions' AS table_name, 'distribution_point' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "distribution_point" IS NULL OR regexp_matches("distribution_point", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM aid_distributions
  UNION ALL SELECT 'aid_distributions' AS table_name, 'staff_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "staff_id" IS NULL OR regexp_matches("staff_id", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM aid_distributions
  UNION ALL SELECT 'aid_distributions' AS table_name, 'verification_method' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "verification_method" IS NULL OR regexp_matches("verification_method", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM aid_distributions
  UNION ALL SELECT 'aid_distributions' AS table_name, 'beneficiary_confirmed' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "beneficiary_confirmed" IS NULL) AS missing_rows FROM aid_distributions
  UNION ALL SELECT 'aid_distributions' AS table_name, 'data_quality_flag' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "data_quality_flag" IS NULL) AS missing_rows FROM aid_distributions
  UNION ALL SELECT 'aid_distributions' AS table_name, 'notes' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "notes" IS NULL OR regexp_matches("notes", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM aid_distributions
  UNION ALL SELECT 'aid_distributions' AS table_name, 'inserted_at' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "inserted_at" IS NULL) AS missing_rows FROM aid_distributions
  UNION ALL SELECT 'health_visits' AS table_name, 'health_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "health_sk" IS NULL) AS missing_rows FROM health_visits
  UNION ALL SELECT 'health_visits' AS table_name, 'health_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "health_id" IS NULL OR regexp_matches("health_id", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM health_visits
  UNION ALL SELECT 'health_visits' AS table_name, 'beneficiary_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "beneficiary_sk" IS NULL) AS missing_rows FROM health_visits
  UNION ALL SELECT 'health_visits' AS table_name, 'location_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "location_sk" IS NULL) AS missing_rows FROM health_visits
  UNION ALL SELECT 'health_visits' AS table_name, 'program_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "program_sk" IS NULL) AS missing_rows FROM health_visits
  UNION ALL SELECT 'health_visits' AS table_name, 'visit_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "visit_date" IS NULL) AS missing_rows FROM health_visits
  UNION ALL SELECT 'health_visits' AS table_name, 'visit_type' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "visit_type" IS NULL OR regexp_matches("visit_type", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM health_visits
  UNION ALL SELECT 'health_visits' AS table_name, 'condition_diagnosed' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "condition_diagnosed" IS NULL OR regexp_matches("condition_diagnosed", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM health_visits
  UNION ALL SELECT 'health_visits' AS table_name, 'severity' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "severity" IS NULL OR regexp_matches("severity", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM health_visits
  UNION ALL SELECT 'health_visits' AS table_name, 'treatment_provided' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "treatment_provided" IS NULL OR regexp_matches("treatment_provided", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM health_visits
  UNION ALL SELECT 'health_visits' AS table_name, 'outcome' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "outcome" IS NULL OR regexp_matches("outcome", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM health_visits
  UNION ALL SELECT 'health_visits' AS table_name, 'days_in_treatment' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "days_in_treatment" IS NULL) AS missing_rows FROM health_visits
  UNION ALL SELECT 'health_visits' AS table_name, 'cost_per_patient_usd' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "cost_per_patient_usd" IS NULL) AS missing_rows FROM health_visits
  UNION ALL SELECT 'health_visits' AS table_name, 'staff_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "staff_id" IS NULL OR regexp_matches("staff_id", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM health_visits
  UNION ALL SELECT 'health_visits' AS table_name, 'facility_type' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "facility_type" IS NULL OR regexp_matches("facility_type", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM health_visits
  UNION ALL SELECT 'health_visits' AS table_name, 'muac_cm' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "muac_cm" IS NULL) AS missing_rows FROM health_visits
  UNION ALL SELECT 'health_visits' AS table_name, 'vaccination_given' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "vaccination_given" IS NULL) AS missing_rows FROM health_visits
  UNION ALL SELECT 'health_visits' AS table_name, 'data_quality_flag' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "data_quality_flag" IS NULL) AS missing_rows FROM health_visits
  UNION ALL SELECT 'health_visits' AS table_name, 'inserted_at' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "inserted_at" IS NULL) AS missing_rows FROM health_visits
  UNION ALL SELECT 'funding_records' AS table_name, 'funding_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "funding_sk" IS NULL) AS missing_rows FROM funding_records
  UNION ALL SELECT 'funding_records' AS table_name, 'funding_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "funding_id" IS NULL OR regexp_matches("funding_id", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_records
  UNION ALL SELECT 'funding_records' AS table_name, 'donor_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "donor_sk" IS NULL) AS missing_rows FROM funding_records
  UNION ALL SELECT 'funding_records' AS table_name, 'program_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "program_sk" IS NULL) AS missing_rows FROM funding_records
  UNION ALL SELECT 'funding_records' AS table_name, 'location_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "location_sk" IS NULL) AS missing_rows FROM funding_records
  UNION ALL SELECT 'funding_records' AS table_name, 'pledge_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "pledge_date" IS NULL) AS missing_rows FROM funding_records
  UNION ALL SELECT 'funding_records' AS table_name, 'pledged_amount_usd' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "pledged_amount_usd" IS NULL) AS missing_rows FROM funding_records
  UNION ALL SELECT 'funding_records' AS table_name, 'received_amount_usd' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "received_amount_usd" IS NULL) AS missing_rows FROM funding_records
  UNION ALL SELECT 'funding_records' AS table_name, 'utilised_amount_usd' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "utilised_amount_usd" IS NULL) AS missing_rows FROM funding_records
  UNION ALL SELECT 'funding_records' AS table_name, 'funding_type' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "funding_type" IS NULL OR regexp_matches("funding_type", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_records
  UNION ALL SELECT 'funding_records' AS table_name, 'grant_code' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "grant_code" IS NULL OR regexp_matches("grant_code", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_records
  UNION ALL SELECT 'funding_records' AS table_name, 'reporting_deadline' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "reporting_deadline" IS NULL) AS missing_rows FROM funding_records
  UNION ALL SELECT 'funding_records' AS table_name, 'compliance_status' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "compliance_status" IS NULL OR regexp_matches("compliance_status", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_records
  UNION ALL SELECT 'funding_records' AS table_name, 'budget_code' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "budget_code" IS NULL OR regexp_matches("budget_code", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_records
  UNION ALL SELECT 'funding_records' AS table_name, 'currency' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "currency" IS NULL OR regexp_matches("currency", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_records
  UNION ALL SELECT 'funding_records' AS table_name, 'exchange_rate' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "exchange_rate" IS NULL) AS missing_rows FROM funding_records
  UNION ALL SELECT 'funding_records' AS table_name, 'inserted_at' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "inserted_at" IS NULL) AS missing_rows FROM funding_records
  UNION ALL SELECT 'delivery_reports' AS table_name, 'distribution_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "distribution_id" IS NULL OR regexp_matches("distribution_id", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'beneficiary_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "beneficiary_sk" IS NULL OR regexp_matches("beneficiary_sk", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'location_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "location_sk" IS NULL OR regexp_matches("location_sk", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'program_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "program_sk" IS NULL OR regexp_matches("program_sk", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'aid_type' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "aid_type" IS NULL OR regexp_matches("aid_type", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'quantity_distributed' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "quantity_distributed" IS NULL OR regexp_matches("quantity_distributed", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'unit_cost_usd' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "unit_cost_usd" IS NULL OR regexp_matches("unit_cost_usd", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'total_cost_usd' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "total_cost_usd" IS NULL OR regexp_matches("total_cost_usd", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'planned_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "planned_date" IS NULL OR regexp_matches("planned_date", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'actual_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "actual_date" IS NULL OR regexp_matches("actual_date", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'delay_days' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "delay_days" IS NULL OR regexp_matches("delay_days", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'delivery_status' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "delivery_status" IS NULL OR regexp_matches("delivery_status", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'transport_mode' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "transport_mode" IS NULL OR regexp_matches("transport_mode", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'distribution_point' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "distribution_point" IS NULL OR regexp_matches("distribution_point", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'staff_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "staff_id" IS NULL OR regexp_matches("staff_id", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'verification_method' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "verification_method" IS NULL OR regexp_matches("verification_method", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'beneficiary_confirmed' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "beneficiary_confirmed" IS NULL OR regexp_matches("beneficiary_confirmed", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'data_quality_flag' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "data_quality_flag" IS NULL OR regexp_matches("data_quality_flag", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'notes' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "notes" IS NULL OR regexp_matches("notes", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'source_file' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "source_file" IS NULL OR regexp_matches("source_file", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'line_no' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "line_no" IS NULL) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'delivery_reports' AS table_name, 'received_at' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "received_at" IS NULL) AS missing_rows FROM delivery_reports
  UNION ALL SELECT 'beneficiary_updates' AS table_name, 'beneficiary_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "beneficiary_id" IS NULL OR regexp_matches("beneficiary_id", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiary_updates
  UNION ALL SELECT 'beneficiary_updates' AS table_name, 'household_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "household_id" IS NULL OR regexp_matches("household_id", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiary_updates
  UNION ALL SELECT 'beneficiary_updates' AS table_name, 'first_name' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "first_name" IS NULL OR regexp_matches("first_name", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiary_updates
  UNION ALL SELECT 'beneficiary_updates' AS table_name, 'last_name' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "last_name" IS NULL OR regexp_matches("last_name", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiary_updates
  UNION ALL SELECT 'beneficiary_updates' AS table_name, 'gender' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "gender" IS NULL OR regexp_matches("gender", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiary_updates
  UNION ALL SELECT 'beneficiary_updates' AS table_name, 'date_of_birth' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "date_of_birth" IS NULL OR regexp_matches("date_of_birth", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiary_updates
  UNION ALL SELECT 'beneficiary_updates' AS table_name, 'age' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "age" IS NULL OR regexp_matches("age", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiary_updates
  UNION ALL SELECT 'beneficiary_updates' AS table_name, 'nationality' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "nationality" IS NULL OR regexp_matches("nationality", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiary_updates
  UNION ALL SELECT 'beneficiary_updates' AS table_name, 'vulnerability_status' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "vulnerability_status" IS NULL OR regexp_matches("vulnerability_status", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiary_updates
  UNION ALL SELECT 'beneficiary_updates' AS table_name, 'household_size' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "household_size" IS NULL OR regexp_matches("household_size", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiary_updates
  UNION ALL SELECT 'beneficiary_updates' AS table_name, 'program_enrolled' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "program_enrolled" IS NULL OR regexp_matches("program_enrolled", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiary_updates
  UNION ALL SELECT 'beneficiary_updates' AS table_name, 'registration_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "registration_date" IS NULL OR regexp_matches("registration_date", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiary_updates
  UNION ALL SELECT 'beneficiary_updates' AS table_name, 'record_status' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "record_status" IS NULL OR regexp_matches("record_status", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiary_updates
  UNION ALL SELECT 'beneficiary_updates' AS table_name, 'biometric_verified' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "biometric_verified" IS NULL OR regexp_matches("biometric_verified", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiary_updates
  UNION ALL SELECT 'beneficiary_updates' AS table_name, 'protection_flag' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "protection_flag" IS NULL OR regexp_matches("protection_flag", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiary_updates
  UNION ALL SELECT 'beneficiary_updates' AS table_name, 'notes' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "notes" IS NULL OR regexp_matches("notes", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiary_updates
  UNION ALL SELECT 'beneficiary_updates' AS table_name, 'source_file' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "source_file" IS NULL OR regexp_matches("source_file", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM beneficiary_updates
  UNION ALL SELECT 'beneficiary_updates' AS table_name, 'line_no' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "line_no" IS NULL) AS missing_rows FROM beneficiary_updates
  UNION ALL SELECT 'beneficiary_updates' AS table_name, 'reported_at' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "reported_at" IS NULL) AS missing_rows FROM beneficiary_updates
  UNION ALL SELECT 'funding_reports' AS table_name, 'funding_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "funding_id" IS NULL OR regexp_matches("funding_id", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_reports
  UNION ALL SELECT 'funding_reports' AS table_name, 'donor_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "donor_sk" IS NULL OR regexp_matches("donor_sk", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_reports
  UNION ALL SELECT 'funding_reports' AS table_name, 'program_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "program_sk" IS NULL OR regexp_matches("program_sk", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_reports
  UNION ALL SELECT 'funding_reports' AS table_name, 'location_sk' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "location_sk" IS NULL OR regexp_matches("location_sk", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_reports
  UNION ALL SELECT 'funding_reports' AS table_name, 'pledge_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "pledge_date" IS NULL OR regexp_matches("pledge_date", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_reports
  UNION ALL SELECT 'funding_reports' AS table_name, 'pledged_amount_usd' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "pledged_amount_usd" IS NULL OR regexp_matches("pledged_amount_usd", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_reports
  UNION ALL SELECT 'funding_reports' AS table_name, 'received_amount_usd' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "received_amount_usd" IS NULL OR regexp_matches("received_amount_usd", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_reports
  UNION ALL SELECT 'funding_reports' AS table_name, 'utilised_amount_usd' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "utilised_amount_usd" IS NULL OR regexp_matches("utilised_amount_usd", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_reports
  UNION ALL SELECT 'funding_reports' AS table_name, 'funding_type' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "funding_type" IS NULL OR regexp_matches("funding_type", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_reports
  UNION ALL SELECT 'funding_reports' AS table_name, 'grant_code' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "grant_code" IS NULL OR regexp_matches("grant_code", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_reports
  UNION ALL SELECT 'funding_reports' AS table_name, 'reporting_deadline' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "reporting_deadline" IS NULL OR regexp_matches("reporting_deadline", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_reports
  UNION ALL SELECT 'funding_reports' AS table_name, 'compliance_status' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "compliance_status" IS NULL OR regexp_matches("compliance_status", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_reports
  UNION ALL SELECT 'funding_reports' AS table_name, 'budget_code' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "budget_code" IS NULL OR regexp_matches("budget_code", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_reports
  UNION ALL SELECT 'funding_reports' AS table_name, 'currency' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "currency" IS NULL OR regexp_matches("currency", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_reports
  UNION ALL SELECT 'funding_reports' AS table_name, 'exchange_rate' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "exchange_rate" IS NULL OR regexp_matches("exchange_rate", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_reports
  UNION ALL SELECT 'funding_reports' AS table_name, 'source_file' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "source_file" IS NULL OR regexp_matches("source_file", '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS missing_rows FROM funding_reports
  UNION ALL SELECT 'funding_reports' AS table_name, 'line_no' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "line_no" IS NULL) AS missing_rows FROM funding_reports
  UNION ALL SELECT 'funding_reports' AS table_name, 'received_at' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE "received_at" IS NULL) AS missing_rows FROM funding_reports
)
SELECT table_name, column_name, CAST(total_rows AS BIGINT) AS total_rows, CAST(missing_rows AS BIGINT) AS missing_rows,
       CASE WHEN total_rows = 0 THEN NULL ELSE CAST((20000 * CAST(missing_rows AS HUGEINT) + total_rows) // (2 * total_rows) AS DOUBLE) / 100 END AS missing_pct
FROM m
