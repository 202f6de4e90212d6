-- People reached (by person id), aid spend and funding received and utilised per year, plus an overall row.
WITH aid AS (
  SELECT year(a.planned_date) AS year, a.total_cost_usd, p.beneficiary_id
  FROM aid_distributions a LEFT JOIN beneficiaries p ON a.beneficiary_sk = p.beneficiary_sk
), ay AS (
  SELECT year, COUNT(DISTINCT beneficiary_id) AS people_reached, SUM(total_cost_usd) AS aid_spend_usd, GROUPING(year) AS overall
  FROM aid GROUP BY ROLLUP (year)
), fy AS (
  SELECT year(pledge_date) AS year, SUM(received_amount_usd) AS funding_received_usd, SUM(utilised_amount_usd) AS funding_utilised_usd,
         GROUPING(year(pledge_date)) AS overall
  FROM funding_records GROUP BY ROLLUP (year(pledge_date))
), j AS (
  SELECT coalesce(ay.year, fy.year) AS year, coalesce(ay.overall, fy.overall) AS overall, people_reached, aid_spend_usd,
         funding_received_usd, funding_utilised_usd,
         CAST(funding_utilised_usd * 100 AS HUGEINT) * 100 AS n, CAST(funding_received_usd * 100 AS HUGEINT) AS d
  FROM ay FULL JOIN fy ON ay.year IS NOT DISTINCT FROM fy.year AND ay.overall = fy.overall
)
SELECT CAST(CASE WHEN overall = 0 THEN year END AS INTEGER) AS year, CAST(coalesce(people_reached, 0) AS BIGINT) AS people_reached,
       aid_spend_usd, funding_received_usd, funding_utilised_usd, CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((200 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS utilisation_pct
FROM j WHERE overall = 1 OR year IS NOT NULL
