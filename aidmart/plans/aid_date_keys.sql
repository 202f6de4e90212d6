-- Calendar key (days since 2022-01-01, plus one) and fiscal year of each planned date.
SELECT distribution_sk, CAST(planned_date - DATE '2022-01-01' + 1 AS BIGINT) AS time_sk,
       CAST(CASE WHEN month(planned_date) >= 7 THEN year(planned_date) ELSE year(planned_date) - 1 END AS SMALLINT) AS fiscal_year
FROM aid_distributions
