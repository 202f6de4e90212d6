-- People whose version history breaks the rules: overlaps, gaps, not exactly one current version, empty or open non-current rows.
WITH ordered AS (
  SELECT *, LAG(scd_end_date) OVER (PARTITION BY beneficiary_id ORDER BY scd_start_date, beneficiary_sk) AS prev_end FROM beneficiaries
), per_person AS (
  SELECT beneficiary_id, COUNT(*) AS versions,
         COUNT(*) FILTER (WHERE is_current) AS current_versions,
         COUNT(*) FILTER (WHERE scd_start_date >= scd_end_date) AS empty_intervals,
         COUNT(*) FILTER (WHERE scd_start_date < prev_end) AS "overlaps",
         COUNT(*) FILTER (WHERE scd_start_date > prev_end) AS gaps,
         COUNT(*) FILTER (WHERE scd_end_date = DATE '9999-12-31' AND NOT is_current) AS open_not_current
  FROM ordered GROUP BY beneficiary_id
)
SELECT beneficiary_id, CAST(versions AS BIGINT) AS versions, CAST(current_versions AS BIGINT) AS current_versions,
       CAST(empty_intervals AS BIGINT) AS empty_intervals, CAST("overlaps" AS BIGINT) AS "overlaps", CAST(gaps AS BIGINT) AS gaps,
       CAST(open_not_current AS BIGINT) AS open_not_current
FROM per_person
WHERE current_versions <> 1 OR empty_intervals > 0 OR "overlaps" > 0 OR gaps > 0 OR open_not_current > 0
