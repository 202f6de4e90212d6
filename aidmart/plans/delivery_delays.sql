-- Delay in days floored at zero, and the three-day breach flag.
SELECT distribution_sk,
       CAST(CASE WHEN actual_date - planned_date < 0 THEN 0 ELSE actual_date - planned_date END AS INTEGER) AS delay_days,
       CASE WHEN actual_date - planned_date < 0 THEN false ELSE actual_date - planned_date > 3 END AS is_late
FROM aid_distributions
