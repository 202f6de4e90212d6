-- Late rate and delay statistics per site and aid type, with the exact median delay of the country.
WITH d AS (
  SELECT c.country, c.camp_name, a.aid_type,
         CASE WHEN a.actual_date - a.planned_date < 0 THEN 0 ELSE a.actual_date - a.planned_date END AS delay
  FROM aid_distributions a JOIN camps c ON a.location_sk = c.location_sk
), med AS (
  SELECT country, quantile_cont(delay, 0.5) AS median_delay_country FROM d WHERE delay IS NOT NULL GROUP BY country
), g AS (
  SELECT country, camp_name, aid_type, COUNT(*) AS total_deliveries,
         COUNT(*) FILTER (WHERE delay > 3) AS delayed_gt3_days,
         CAST(SUM(delay) AS DOUBLE) / COUNT(delay) AS avg_delay_days,
         CAST(MAX(delay) AS INTEGER) AS max_delay_days
  FROM d GROUP BY country, camp_name, aid_type
)
SELECT g.country, g.camp_name, g.aid_type, CAST(total_deliveries AS BIGINT) AS total_deliveries,
       CAST(delayed_gt3_days AS BIGINT) AS delayed_gt3_days,
       CAST((20000 * CAST(delayed_gt3_days AS HUGEINT) + total_deliveries) // (2 * total_deliveries) AS DOUBLE) / 100 AS delay_rate_pct,
       avg_delay_days, max_delay_days, CAST(med.median_delay_country AS DOUBLE) AS median_delay_country
FROM g LEFT JOIN med ON g.country = med.country
