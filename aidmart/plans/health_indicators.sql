-- Referral and malnutrition flags; arm circumference only on malnutrition visits.
SELECT health_sk, coalesce(outcome = 'Referred', false) AS referred_out,
       coalesce(contains(condition_diagnosed, 'Malnutrition'), false) AS malnutrition_flag,
       CASE WHEN coalesce(contains(condition_diagnosed, 'Malnutrition'), false) THEN muac_cm END AS muac_cm
FROM health_visits
