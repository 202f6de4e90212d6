-- Each health visit with its patient, the version valid on the visit date and the age then.
WITH a AS (
  SELECT h.health_sk, h.visit_date, p.beneficiary_id
  FROM health_visits h LEFT JOIN beneficiaries p ON h.beneficiary_sk = p.beneficiary_sk
), c AS (
  SELECT a.*, v.beneficiary_sk AS version_sk, v.vulnerability_status, v.date_of_birth,
         row_number() OVER (PARTITION BY a.health_sk ORDER BY v.scd_start_date DESC NULLS LAST, v.beneficiary_sk DESC NULLS LAST) AS pick
  FROM a LEFT JOIN beneficiaries v
    ON v.beneficiary_id = a.beneficiary_id AND v.scd_start_date <= a.visit_date AND a.visit_date < v.scd_end_date
)
SELECT health_sk, beneficiary_id, version_sk, vulnerability_status AS vulnerability_at_visit,
       CAST(floor((visit_date - date_of_birth) / 365) AS INTEGER) AS age_at_visit
FROM c WHERE pick = 1
