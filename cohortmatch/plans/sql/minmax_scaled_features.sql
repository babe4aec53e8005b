-- Cohort rows with covariates scaled to [0, 1] over all rows; constants scale to 0.
WITH c AS (SELECT * FROM ({month_cohort})),
r AS (SELECT min(volume) AS v0, max(volume) AS v1, min(intent) AS i0, max(intent) AS i1,
             min(recruits) AS r0, max(recruits) AS r1 FROM c)
SELECT member_id, enrolled,
  CASE WHEN v1 = v0 THEN 0.0 ELSE (volume - v0) / (v1 - v0) END AS volume_scaled,
  CASE WHEN i1 = i0 THEN 0.0 ELSE (intent - i0)::DOUBLE / (i1 - i0) END AS intent_scaled,
  CASE WHEN r1 = r0 THEN 0.0 ELSE (recruits - r0)::DOUBLE / (r1 - r0) END AS recruits_scaled
FROM c, r
