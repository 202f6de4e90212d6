-- Aid and care per person over all versions, with the longest gap between days of service.
WITH services AS (
  SELECT beneficiary_sk, actual_date AS day, 1 AS delivery, total_cost_usd AS usd, 0 AS visit FROM aid_distributions WHERE actual_date IS NOT NULL
  UNION ALL SELECT beneficiary_sk, visit_date, 0, NULL, 1 FROM health_visits
), person AS (
  SELECT b.beneficiary_id, s.* EXCLUDE (beneficiary_sk) FROM beneficiaries b LEFT JOIN services s USING (beneficiary_sk)
), gaps AS (
  SELECT beneficiary_id, day - lag(day) OVER (PARTITION BY beneficiary_id ORDER BY day) AS gap
  FROM (SELECT DISTINCT beneficiary_id, day FROM person WHERE day IS NOT NULL)
), longest AS (SELECT beneficiary_id, max(gap) AS gap FROM gaps GROUP BY ALL)
SELECT beneficiary_id, coalesce(sum(delivery), 0)::BIGINT AS deliveries, coalesce(sum(usd), 0)::DECIMAL(28,2) AS aid_usd,
  coalesce(sum(visit), 0)::BIGINT AS visits, min(day) AS first_service, max(day) AS last_service, any_value(gap)::INT AS longest_gap_days
FROM person LEFT JOIN longest USING (beneficiary_id) GROUP BY beneficiary_id
