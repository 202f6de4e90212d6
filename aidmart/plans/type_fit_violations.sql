-- Text values longer than the declared column length.
  SELECT 'aid_distributions' AS table_name, 'distribution_id' AS column_name, CAST(distribution_sk AS BIGINT) AS row_key, CAST(length(distribution_id) AS INTEGER) AS length, 20 AS max_length FROM aid_distributions WHERE length(distribution_id) > 20 UNION ALL
  SELECT 'aid_distributions' AS table_name, 'aid_type' AS column_name, CAST(distribution_sk AS BIGINT) AS row_key, CAST(length(aid_type) AS INTEGER) AS length, 100 AS max_length FROM aid_distributions WHERE length(aid_type) > 100 UNION ALL
  SELECT 'aid_distributions' AS table_name, 'delivery_status' AS column_name, CAST(distribution_sk AS BIGINT) AS row_key, CAST(length(delivery_status) AS INTEGER) AS length, 50 AS max_length FROM aid_distributions WHERE length(delivery_status) > 50 UNION ALL
  SELECT 'aid_distributions' AS table_name, 'transport_mode' AS column_name, CAST(distribution_sk AS BIGINT) AS row_key, CAST(length(transport_mode) AS INTEGER) AS length, 50 AS max_length FROM aid_distributions WHERE length(transport_mode) > 50 UNION ALL
  SELECT 'aid_distributions' AS table_name, 'distribution_point' AS column_name, CAST(distribution_sk AS BIGINT) AS row_key, CAST(length(distribution_point) AS INTEGER) AS length, 20 AS max_length FROM aid_distributions WHERE length(distribution_point) > 20 UNION ALL
  SELECT 'aid_distributions' AS table_name, 'staff_id' AS column_name, CAST(distribution_sk AS BIGINT) AS row_key, CAST(length(staff_id) AS INTEGER) AS length, 20 AS max_length FROM aid_distributions WHERE length(staff_id) > 20 UNION ALL
  SELECT 'aid_distributions' AS table_name, 'verification_method' AS column_name, CAST(distribution_sk AS BIGINT) AS row_key, CAST(length(verification_method) AS INTEGER) AS length, 50 AS max_length FROM aid_distributions WHERE length(verification_method) > 50 UNION ALL
  SELECT 'aid_distributions' AS table_name, 'notes' AS column_name, CAST(distribution_sk AS BIGINT) AS row_key, CAST(length(notes) AS INTEGER) AS length, 500 AS max_length FROM aid_distributions WHERE length(notes) > 500 UNION ALL
  SELECT 'beneficiaries' AS table_name, 'beneficiary_id' AS column_name, CAST(beneficiary_sk AS BIGINT) AS row_key, CAST(length(beneficiary_id) AS INTEGER) AS length, 20 AS max_length FROM beneficiaries WHERE length(beneficiary_id) > 20 UNION ALL
  SELECT 'beneficiaries' AS table_name, 'household_id' AS column_name, CAST(beneficiary_sk AS BIGINT) AS row_key, CAST(length(household_id) AS INTEGER) AS length, 20 AS max_length FROM beneficiaries WHERE length(household_id) > 20 UNION ALL
  SELECT 'beneficiaries' AS table_name, 'first_name' AS column_name, CAST(beneficiary_sk AS BIGINT) AS row_key, CAST(length(first_name) AS INTEGER) AS length, 100 AS max_length FROM beneficiaries WHERE length(first_name) > 100 UNION ALL
  SELECT 'beneficiaries' AS table_name, 'last_name' AS column_name, CAST(beneficiary_sk AS BIGINT) AS row_key, CAST(length(last_name) AS INTEGER) AS length, 100 AS max_length FROM beneficiaries WHERE length(last_name) > 100 UNION ALL
  SELECT 'beneficiaries' AS table_name, 'gender' AS column_name, CAST(beneficiary_sk AS BIGINT) AS row_key, CAST(length(gender) AS INTEGER) AS length, 10 AS max_length FROM beneficiaries WHERE length(gender) > 10 UNION ALL
  SELECT 'beneficiaries' AS table_name, 'nationality' AS column_name, CAST(beneficiary_sk AS BIGINT) AS row_key, CAST(length(nationality) AS INTEGER) AS length, 100 AS max_length FROM beneficiaries WHERE length(nationality) > 100 UNION ALL
  SELECT 'beneficiaries' AS table_name, 'vulnerability_status' AS column_name, CAST(beneficiary_sk AS BIGINT) AS row_key, CAST(length(vulnerability_status) AS INTEGER) AS length, 50 AS max_length FROM beneficiaries WHERE length(vulnerability_status) > 50 UNION ALL
  SELECT 'beneficiaries' AS table_name, 'program_enrolled' AS column_name, CAST(beneficiary_sk AS BIGINT) AS row_key, CAST(length(program_enrolled) AS INTEGER) AS length, 100 AS max_length FROM beneficiaries WHERE length(program_enrolled) > 100 UNION ALL
  SELECT 'beneficiaries' AS table_name, 'record_status' AS column_name, CAST(beneficiary_sk AS BIGINT) AS row_key, CAST(length(record_status) AS INTEGER) AS length, 20 AS max_length FROM beneficiaries WHERE length(record_status) > 20 UNION ALL
  SELECT 'beneficiaries' AS table_name, 'notes' AS column_name, CAST(beneficiary_sk AS BIGINT) AS row_key, CAST(length(notes) AS INTEGER) AS length, 500 AS max_length FROM beneficiaries WHERE length(notes) > 500
