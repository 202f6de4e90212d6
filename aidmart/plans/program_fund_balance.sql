-- Funds against recorded costs per program and fiscal year (July to June), with the running balance.
WITH amounts AS (
  SELECT program_sk, pledge_date AS day, received_amount_usd AS received, utilised_amount_usd AS used, 0 AS aid, 0 AS health FROM funding_records
  UNION ALL SELECT program_sk, planned_date, 0, 0, total_cost_usd, 0 FROM aid_distributions
  UNION ALL SELECT program_sk, visit_date, 0, 0, 0, cost_per_patient_usd FROM health_visits
), years AS (
  SELECT program_sk, year(day - INTERVAL 6 MONTH)::SMALLINT AS fiscal_year, coalesce(sum(received), 0)::DECIMAL(28,2) AS received_usd,
    coalesce(sum(used), 0)::DECIMAL(28,2) AS reported_used_usd, coalesce(sum(aid), 0)::DECIMAL(28,2) AS aid_cost_usd,
    coalesce(sum(health), 0)::DECIMAL(28,2) AS health_cost_usd
  FROM amounts GROUP BY ALL
)
SELECT program_sk, program_name, fiscal_year, received_usd, reported_used_usd, aid_cost_usd, health_cost_usd,
  reported_used_usd - aid_cost_usd - health_cost_usd AS unexplained_usd,
  sum(received_usd - aid_cost_usd - health_cost_usd) OVER (PARTITION BY program_sk ORDER BY fiscal_year NULLS FIRST) AS closing_balance_usd
FROM years LEFT JOIN aid_programs USING (program_sk)
