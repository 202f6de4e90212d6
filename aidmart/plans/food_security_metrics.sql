-- Per country: food rations delivered, share of visits with malnutrition and their mean arm circumference.
WITH f AS (
  SELECT c.country, SUM(CASE WHEN a.aid_type = 'Food Ration' THEN a.quantity_distributed END) AS food
  FROM aid_distributions a JOIN camps c ON a.location_sk = c.location_sk GROUP BY c.country
), v AS (
  SELECT c.country, COUNT(*) AS visits,
         COUNT(*) FILTER (WHERE contains(h.condition_diagnosed, 'Malnutrition')) AS maln_n,
         SUM(CASE WHEN contains(h.condition_diagnosed, 'Malnutrition') THEN h.muac_cm END) AS muac_sum,
         COUNT(CASE WHEN contains(h.condition_diagnosed, 'Malnutrition') THEN h.muac_cm END) AS muac_n
  FROM health_visits h JOIN camps c ON h.location_sk = c.location_sk GROUP BY c.country
), j AS (
  SELECT coalesce(f.country, v.country) AS country, f.food, v.visits, v.maln_n, v.muac_sum, v.muac_n,
         CAST(v.maln_n AS HUGEINT) * 100 AS n, CAST(v.visits AS HUGEINT) AS d,
         CAST(v.muac_sum * 10 AS HUGEINT) AS mn, CAST(v.muac_n AS HUGEINT) * 10 AS md
  FROM f FULL JOIN v ON f.country = v.country
)
SELECT country, CAST(coalesce(food, 0) AS BIGINT) AS food_rations, CAST(coalesce(visits, 0) AS BIGINT) AS visits,
       CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((200 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS malnutrition_visit_pct,
       CASE WHEN md = 0 THEN NULL ELSE CAST((CASE WHEN mn < 0 THEN -1 ELSE 1 END) * ((200 * abs(mn) + md) // (2 * md)) AS DOUBLE) / 100 END AS mean_muac_cm
FROM j
