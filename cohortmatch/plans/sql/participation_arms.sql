-- Distinct cohort members as full participants (8+ tasks), partial ones, or pool.
SELECT member_id,
  CASE WHEN max(enrolled) = 1 AND max(tasks_completed) >= 8 THEN 'treated'
       WHEN max(enrolled) = 1 THEN 'partial' ELSE 'pool' END AS arm,
  max(tasks_completed) AS tasks_completed
FROM ({month_cohort}) GROUP BY member_id
