-- Spend, reach and late rate at site, country, region and overall level.
WITH d AS (
  SELECT c.region, c.country, a.location_sk, c.camp_name, a.beneficiary_sk, a.total_cost_usd,
         CASE WHEN a.actual_date - a.planned_date < 0 THEN 0 ELSE a.actual_date - a.planned_date END > 3 AS late
  FROM aid_distributions a JOIN camps c ON a.location_sk = c.location_sk
), g AS (
  SELECT region, country, location_sk, camp_name, GROUPING(region, country, location_sk, camp_name) AS gid,
         SUM(total_cost_usd) AS spend_usd, COUNT(DISTINCT beneficiary_sk) AS reach,
         COUNT(*) FILTER (WHERE late) AS late_n, COUNT(*) AS rows_n
  FROM d GROUP BY GROUPING SETS ((region, country, location_sk, camp_name), (region, country), (region), ())
), p AS (SELECT *, CAST(late_n AS HUGEINT) * 100 AS n, CAST(rows_n AS HUGEINT) AS d FROM g)
SELECT CASE gid WHEN 0 THEN 'site' WHEN 3 THEN 'country' WHEN 7 THEN 'region' ELSE 'all' END AS level,
       region, country, location_sk, camp_name, spend_usd, CAST(reach AS BIGINT) AS reach, CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((200 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS late_rate_pct
FROM p
