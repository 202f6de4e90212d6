-- Deliveries delayed more than three days, with site and program.
SELECT a.distribution_sk, a.distribution_id, c.country, c.camp_name, p.program_name, a.planned_date, a.actual_date,
       CAST(a.actual_date - a.planned_date AS INTEGER) AS delay_days
FROM aid_distributions a
LEFT JOIN camps c ON a.location_sk = c.location_sk
LEFT JOIN aid_programs p ON a.program_sk = p.program_sk
WHERE a.actual_date - a.planned_date > 3
