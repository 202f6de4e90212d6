-- Each country's 2024 site ranking under the row filter, with shares of the country's total.
WITH per_site AS (
  SELECT c.country, c.camp_name, SUM(a.total_cost_usd) AS total_aid_usd,
         COUNT(DISTINCT a.beneficiary_sk) AS unique_beneficiaries
  FROM aid_distributions a JOIN camps c ON a.location_sk = c.location_sk
  WHERE a.planned_date >= DATE '2024-01-01' AND a.planned_date < DATE '2025-01-01'
  GROUP BY c.country, c.camp_name
), ranked AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY country ORDER BY total_aid_usd DESC NULLS LAST) AS INTEGER) AS aid_rank,
         SUM(total_aid_usd) OVER (PARTITION BY country) AS country_total_usd
  FROM per_site
), parts AS (
  SELECT *, CAST(total_aid_usd * 100 AS HUGEINT) * 100 AS n, CAST(country_total_usd * 100 AS HUGEINT) AS d FROM ranked
)
SELECT country, camp_name, total_aid_usd, CAST(unique_beneficiaries AS BIGINT) AS unique_beneficiaries, aid_rank,
       country_total_usd,
       CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((200 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS pct_of_country
FROM parts
