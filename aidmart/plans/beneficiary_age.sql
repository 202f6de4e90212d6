-- Age at 2024-12-31 in whole 365-day years.
SELECT beneficiary_sk, CAST(floor((DATE '2024-12-31' - date_of_birth) / 365) AS INTEGER) AS age
FROM beneficiaries
