-- Deliveries visible to the principal 'Sudan': sites whose country is exactly 'Sudan'.
SELECT a.distribution_sk, a.location_sk
FROM aid_distributions a
WHERE a.location_sk IN (SELECT location_sk FROM camps WHERE country = 'Sudan')
