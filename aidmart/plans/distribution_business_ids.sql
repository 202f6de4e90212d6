-- Standard delivery id from the surrogate key, and whether the recorded id equals it.
SELECT distribution_sk, 'DIST-' || CASE WHEN length(CAST(distribution_sk AS VARCHAR)) >= 6 THEN CAST(distribution_sk AS VARCHAR)
                                        ELSE lpad(CAST(distribution_sk AS VARCHAR), 6, '0') END AS expected_id,
       coalesce(distribution_id = 'DIST-' || CASE WHEN length(CAST(distribution_sk AS VARCHAR)) >= 6 THEN CAST(distribution_sk AS VARCHAR)
                                        ELSE lpad(CAST(distribution_sk AS VARCHAR), 6, '0') END, false) AS id_matches
FROM aid_distributions
