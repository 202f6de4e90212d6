-- Deliveries priced at the standard unit cost of their aid type.
WITH priced AS (
  SELECT distribution_sk, total_cost_usd, quantity_distributed,
         CAST(CASE aid_type WHEN 'Food Ration' THEN 45 WHEN 'Cash Transfer' THEN 100 WHEN 'NFI Kit' THEN 85
              WHEN 'Medical Supplies' THEN 120 WHEN 'Shelter Kit' THEN 250 WHEN 'WASH Kit' THEN 60
              WHEN 'Education Kit' THEN 35 WHEN 'Winterization Kit' THEN 75 END AS DECIMAL(10,2)) AS unit
  FROM aid_distributions
)
SELECT distribution_sk, unit AS standard_unit_cost_usd,
       CAST(quantity_distributed * unit AS DECIMAL(18,2)) AS standard_total_usd,
       CAST(total_cost_usd - CAST(quantity_distributed * unit AS DECIMAL(18,2)) AS DECIMAL(19,2)) AS cost_variance_usd
FROM priced
