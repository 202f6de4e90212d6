-- Cases, recoveries, deaths and half-up rates and means per country, condition and severity.
WITH g AS (
  SELECT c.country, h.condition_diagnosed, h.severity, COUNT(*) AS cases,
         COUNT(*) FILTER (WHERE h.outcome = 'Recovered') AS recovered,
         COUNT(*) FILTER (WHERE h.outcome = 'Deceased') AS deaths,
         CAST(SUM(h.days_in_treatment) AS HUGEINT) AS ds, COUNT(h.days_in_treatment) AS dn,
         CAST(SUM(h.cost_per_patient_usd) * 100 AS HUGEINT) AS cs, COUNT(h.cost_per_patient_usd) AS cn
  FROM health_visits h JOIN camps c ON h.location_sk = c.location_sk
  GROUP BY c.country, h.condition_diagnosed, h.severity
)
SELECT country, condition_diagnosed, severity, CAST(cases AS BIGINT) AS cases, CAST(recovered AS BIGINT) AS recovered,
       CAST(deaths AS BIGINT) AS deaths,
       CAST((20000 * CAST(recovered AS HUGEINT) + cases) // (2 * cases) AS DOUBLE) / 100 AS recovery_rate_pct,
       CASE WHEN dn = 0 THEN NULL ELSE CAST((CASE WHEN ds < 0 THEN -1 ELSE 1 END) * ((20 * abs(ds) + dn) // (2 * dn)) AS DOUBLE) / 10 END AS avg_treatment_days,
       CASE WHEN cn = 0 THEN NULL ELSE CAST((CASE WHEN cs < 0 THEN -1 ELSE 1 END) * ((2 * abs(cs) + cn) // (2 * cn)) AS DOUBLE) / 100 END AS avg_cost_usd
FROM g
