-- The open version of each person, with age at 2024-12-31 and the person's version count.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY beneficiary_id ORDER BY is_current DESC, scd_start_date DESC, beneficiary_sk DESC) AS pick,
         COUNT(*) OVER (PARTITION BY beneficiary_id) AS versions
  FROM beneficiaries
)
SELECT beneficiary_id, beneficiary_sk, household_size, vulnerability_status, record_status,
       CAST(floor((DATE '2024-12-31' - date_of_birth) / 365) AS INTEGER) AS age, CAST(versions AS BIGINT) AS versions
FROM ranked WHERE pick = 1 AND is_current
