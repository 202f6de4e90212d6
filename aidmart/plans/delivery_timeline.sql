-- Deliveries, mean delay (floored at zero) and undelivered count by planned month and status.
SELECT CAST(date_trunc('month', planned_date) AS DATE) AS planned_month, delivery_status, CAST(COUNT(*) AS BIGINT) AS deliveries,
       CAST(SUM(CASE WHEN actual_date - planned_date < 0 THEN 0 ELSE actual_date - planned_date END) AS DOUBLE)
         / COUNT(actual_date - planned_date) AS avg_delay_days,
       CAST(COUNT(*) FILTER (WHERE actual_date IS NULL) AS BIGINT) AS undelivered
FROM aid_distributions GROUP BY 1, 2
