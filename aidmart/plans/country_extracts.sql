-- Size of each country's extract of each fact, as an administrator sees them.
SELECT country, 'aid_distributions' AS table_name, count(*) AS row_count, count(DISTINCT beneficiary_sk) AS people, sum(total_cost_usd) AS amount_usd
FROM aid_distributions LEFT JOIN camps USING (location_sk) GROUP BY country
UNION ALL SELECT country, 'health_visits', count(*), count(DISTINCT beneficiary_sk), sum(cost_per_patient_usd)
FROM health_visits LEFT JOIN camps USING (location_sk) GROUP BY country
UNION ALL SELECT country, 'funding_records', count(*), NULL, sum(received_amount_usd)
FROM funding_records LEFT JOIN camps USING (location_sk) GROUP BY country
