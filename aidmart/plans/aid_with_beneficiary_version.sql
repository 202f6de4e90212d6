-- Each delivery with its person and the version valid on the planned date (latest start, then largest key).
WITH a AS (
  SELECT d.distribution_sk, d.planned_date, p.beneficiary_id
  FROM aid_distributions d LEFT JOIN beneficiaries p ON d.beneficiary_sk = p.beneficiary_sk
), c AS (
  SELECT a.*, v.beneficiary_sk AS version_sk, v.household_size, v.vulnerability_status,
         row_number() OVER (PARTITION BY a.distribution_sk ORDER BY v.scd_start_date DESC NULLS LAST, v.beneficiary_sk DESC NULLS LAST) AS pick
  FROM a LEFT JOIN beneficiaries v
    ON v.beneficiary_id = a.beneficiary_id AND v.scd_start_date <= a.planned_date AND a.planned_date < v.scd_end_date
)
SELECT distribution_sk, beneficiary_id, version_sk, household_size AS household_size_at_delivery,
       vulnerability_status AS vulnerability_at_delivery
FROM c WHERE pick = 1
