-- Monthly spend with year-to-date, previous month and half-up growth percentage.
WITH monthly AS (
  SELECT CAST(year(planned_date) AS INTEGER) AS year, CAST(month(planned_date) AS INTEGER) AS month,
         SUM(total_cost_usd) AS monthly_aid_usd,
         COUNT(*) AS distributions,
         COUNT(DISTINCT beneficiary_sk) AS beneficiaries
  FROM aid_distributions WHERE planned_date IS NOT NULL
  GROUP BY 1, 2
), trend AS (
  SELECT *,
         SUM(monthly_aid_usd) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_aid_usd,
         LAG(monthly_aid_usd) OVER (ORDER BY year, month) AS prev_month_aid
  FROM monthly
), parts AS (
  SELECT *, CAST((monthly_aid_usd - prev_month_aid) * 100 AS HUGEINT) * 100 AS n, CAST(prev_month_aid * 100 AS HUGEINT) AS d FROM trend
)
SELECT year, month, strftime(make_date(year, month, 1), '%B') AS month_name, monthly_aid_usd,
       CAST(distributions AS BIGINT) AS distributions, CAST(beneficiaries AS BIGINT) AS beneficiaries,
       ytd_aid_usd, prev_month_aid,
       CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((200 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS mom_growth_pct
FROM parts
