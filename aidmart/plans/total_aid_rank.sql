-- All-time spend per site key, ranked from largest.
SELECT location_sk AS location, SUM(total_cost_usd) AS total_aid,
       CAST(RANK() OVER (ORDER BY SUM(total_cost_usd) DESC NULLS LAST) AS INTEGER) AS aid_rank
FROM aid_distributions GROUP BY location_sk
