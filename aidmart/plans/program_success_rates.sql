-- Per program with deliveries: share completed and share confirmed by the beneficiary.
WITH g AS (
  SELECT a.program_sk, p.program_name, COUNT(*) AS deliveries,
         COUNT(*) FILTER (WHERE a.delivery_status = 'Completed') AS completed,
         COUNT(*) FILTER (WHERE a.beneficiary_confirmed) AS confirmed
  FROM aid_distributions a JOIN aid_programs p ON a.program_sk = p.program_sk
  GROUP BY a.program_sk, p.program_name
)
SELECT program_sk, program_name, CAST(deliveries AS BIGINT) AS deliveries,
       CAST((20000 * CAST(completed AS HUGEINT) + deliveries) // (2 * deliveries) AS DOUBLE) / 100 AS completed_pct,
       CAST((20000 * CAST(confirmed AS HUGEINT) + deliveries) // (2 * deliveries) AS DOUBLE) / 100 AS confirmed_pct
FROM g
