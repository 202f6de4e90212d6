-- One row per day of every year with planned deliveries, with the time dimension's attributes.
WITH span AS (
  SELECT make_date(year(min(planned_date)), 1, 1) AS lo, make_date(year(max(planned_date)), 12, 31) AS hi FROM aid_distributions
), days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM span
)
SELECT CAST(full_date - DATE '2022-01-01' + 1 AS BIGINT) AS time_sk, full_date,
       CAST(day(full_date) AS SMALLINT) AS day, CAST(month(full_date) AS SMALLINT) AS month, monthname(full_date) AS month_name,
       CAST(quarter(full_date) AS SMALLINT) AS quarter, 'Q' || CAST(quarter(full_date) AS VARCHAR) AS quarter_name,
       CAST(year(full_date) AS SMALLINT) AS year,
       CAST(CASE WHEN month(full_date) >= 7 THEN year(full_date) ELSE year(full_date) - 1 END AS SMALLINT) AS fiscal_year,
       CAST(weekofyear(full_date) AS SMALLINT) AS week_number, dayname(full_date) AS day_of_week,
       isodow(full_date) >= 6 AS is_weekend, full_date = last_day(full_date) AS is_month_end
FROM days
