-- Position of each member within its arm by member id.
SELECT member_id, arm, row_number() OVER (PARTITION BY arm ORDER BY member_id) AS position
FROM ({cohort_arms})
