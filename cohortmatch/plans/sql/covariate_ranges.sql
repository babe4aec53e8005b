-- Minimum, maximum and span of each matching covariate over the cohort rows.
WITH c AS (SELECT * FROM ({month_cohort}))
SELECT 'volume' AS covariate, min(volume)::DOUBLE AS min, max(volume)::DOUBLE AS max,
       (max(volume) - min(volume))::DOUBLE AS span FROM c
UNION ALL
SELECT 'recruits', min(recruits)::DOUBLE, max(recruits)::DOUBLE, (max(recruits) - min(recruits))::DOUBLE FROM c
UNION ALL
SELECT 'intent', min(intent)::DOUBLE, max(intent)::DOUBLE, (max(intent) - min(intent))::DOUBLE FROM c
