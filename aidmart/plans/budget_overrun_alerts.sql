-- Programs whose delivery spend exceeds the budget, with the overrun in USD and percent.
WITH s AS (SELECT program_sk, SUM(total_cost_usd) AS spend_usd FROM aid_distributions GROUP BY program_sk),
o AS (
  SELECT p.program_sk, p.program_name, p.budget_usd, s.spend_usd, s.spend_usd - p.budget_usd AS overrun_usd,
         CAST((s.spend_usd - p.budget_usd) * 100 AS HUGEINT) * 100 AS n, CAST(p.budget_usd * 100 AS HUGEINT) AS d
  FROM aid_programs p JOIN s ON p.program_sk = s.program_sk
  WHERE p.budget_usd IS NOT NULL AND s.spend_usd > p.budget_usd
)
SELECT program_sk, program_name, budget_usd, spend_usd, overrun_usd, CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((200 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS overrun_pct FROM o
