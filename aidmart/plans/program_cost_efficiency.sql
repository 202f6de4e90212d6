-- Cost per person, budget use and reach per program group; dense rank on the exact cost per person.
WITH per_program AS (
  SELECT p.program_name, p.sector, p.target_beneficiaries, p.budget_usd,
         SUM(a.total_cost_usd) AS total_cost,
         COUNT(DISTINCT a.beneficiary_sk) AS unique_bens
  FROM aid_distributions a JOIN aid_programs p ON a.program_sk = p.program_sk
  GROUP BY p.program_name, p.sector, p.target_beneficiaries, p.budget_usd
), parts AS (
  SELECT *, CAST(total_cost * 100 AS HUGEINT) AS tc, CAST(budget_usd * 100 AS HUGEINT) AS bc,
         CAST(unique_bens AS HUGEINT) AS ub, CAST(target_beneficiaries AS HUGEINT) AS tb
  FROM per_program
)
SELECT program_name, sector, target_beneficiaries, budget_usd, total_cost, CAST(unique_bens AS BIGINT) AS unique_bens,
  CASE WHEN ub = 0 THEN NULL ELSE CAST((CASE WHEN (tc < 0) <> (ub < 0) THEN -1 ELSE 1 END) * ((2 * abs(tc) + abs(ub)) // (2 * abs(ub))) AS DOUBLE) / 100 END AS cost_per_beneficiary,
  CASE WHEN bc = 0 THEN NULL ELSE CAST((CASE WHEN (tc < 0) <> (bc < 0) THEN -1 ELSE 1 END) * ((200 * abs(100 * tc) + abs(bc)) // (2 * abs(bc))) AS DOUBLE) / 100 END AS budget_utilisation_pct,
  CASE WHEN tb = 0 THEN NULL ELSE CAST((CASE WHEN (ub < 0) <> (tb < 0) THEN -1 ELSE 1 END) * ((200 * abs(100 * ub) + abs(tb)) // (2 * abs(tb))) AS DOUBLE) / 100 END AS reach_pct,
  CAST(DENSE_RANK() OVER (ORDER BY CAST(tc AS DOUBLE) / ub ASC NULLS FIRST) AS INTEGER) AS efficiency_rank
FROM parts
