-- Raw-covariate pairs with both members' covariates.
WITH m AS (SELECT member_id, max(volume) AS volume, max(recruits) AS recruits, max(intent) AS intent
           FROM ({month_cohort}) GROUP BY member_id)
SELECT p.match_order, p.treated_id, p.control_id, t.volume AS treated_volume, c.volume AS control_volume,
       t.recruits AS treated_recruits, c.recruits AS control_recruits, t.intent AS treated_intent,
       c.intent AS control_intent
FROM ({greedy_match_raw_covariates}) p JOIN m t ON t.member_id = p.treated_id
JOIN m c ON c.member_id = p.control_id
