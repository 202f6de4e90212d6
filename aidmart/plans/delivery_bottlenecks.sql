-- Per country, the three transport-mode and distribution-point pairs with the highest late rate (ties kept).
WITH pairs AS (
  SELECT c.country, a.transport_mode, a.distribution_point, COUNT(*) AS deliveries,
         COUNT(*) FILTER (WHERE CASE WHEN a.actual_date - a.planned_date < 0 THEN 0 ELSE a.actual_date - a.planned_date END > 3) AS late
  FROM aid_distributions a JOIN camps c ON a.location_sk = c.location_sk
  GROUP BY c.country, a.transport_mode, a.distribution_point
), r AS (
  SELECT *, RANK() OVER (PARTITION BY country ORDER BY CAST(late AS DOUBLE) / deliveries DESC) AS bottleneck_rank,
         CAST(late AS HUGEINT) * 100 AS n, CAST(deliveries AS HUGEINT) AS d
  FROM pairs
)
SELECT country, transport_mode, distribution_point, CAST(deliveries AS BIGINT) AS deliveries, CAST(late AS BIGINT) AS late,
       CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((200 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS late_rate_pct, CAST(bottleneck_rank AS INTEGER) AS bottleneck_rank
FROM r WHERE bottleneck_rank <= 3
