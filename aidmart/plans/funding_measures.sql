-- Balance, utilisation rate (half-up to one place, 0 without receipts) and fiscal year per funding record.
WITH p AS (
  SELECT *, CAST(utilised_amount_usd * 100 AS HUGEINT) * 100 AS n, CAST(received_amount_usd * 100 AS HUGEINT) AS d FROM funding_records
)
SELECT funding_sk, CAST(received_amount_usd - utilised_amount_usd AS DECIMAL(19,2)) AS balance_usd,
       CASE WHEN d IS NULL THEN NULL WHEN d <= 0 THEN CAST(0 AS DECIMAL(7,1))
            ELSE CAST(CAST((CASE WHEN n < 0 THEN -1 ELSE 1 END) * ((20 * abs(n) + d) // (2 * d)) AS DECIMAL(38,0)) / 10 AS DECIMAL(7,1)) END AS utilisation_rate_pct,
       CAST(CASE WHEN month(pledge_date) >= 7 THEN year(pledge_date) ELSE year(pledge_date) - 1 END AS SMALLINT) AS fiscal_year
FROM p
