-- Totals, balance and amount-weighted utilisation per grant code.
WITH g AS (
  SELECT grant_code, COUNT(*) AS records, SUM(pledged_amount_usd) AS total_pledged, SUM(received_amount_usd) AS total_received,
         SUM(utilised_amount_usd) AS total_utilised
  FROM funding_records WHERE grant_code IS NOT NULL GROUP BY grant_code
), p AS (SELECT *, CAST(total_utilised * 100 AS HUGEINT) * 100 AS n, CAST(total_received * 100 AS HUGEINT) AS d FROM g)
SELECT grant_code, CAST(records AS BIGINT) AS records, total_pledged, total_received, total_utilised,
       total_received - total_utilised AS balance_usd, CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((200 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS weighted_utilisation_pct
FROM p
