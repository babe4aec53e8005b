-- The six smallest member ids of each arm.
SELECT arm, member_id, volume, enrolled FROM (
  SELECT arm, member_id, volume, CASE WHEN arm = 'treated' THEN 1 ELSE 0 END AS enrolled,
         row_number() OVER (PARTITION BY arm ORDER BY member_id) AS position
  FROM ({cohort_arms})) WHERE position <= 6
