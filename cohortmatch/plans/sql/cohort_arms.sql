-- Distinct cohort members as participants ('treated') or possible controls ('pool').
SELECT member_id, CASE WHEN max(enrolled) = 1 THEN 'treated' ELSE 'pool' END AS arm,
       max(volume) AS volume, max(recruits) AS recruits, max(intent) AS intent
FROM ({month_cohort}) GROUP BY member_id
