-- Cohort rows with the control flag from the volume match.
SELECT c.member_id, c.enrolled,
       CASE WHEN c.member_id IN (SELECT control_id FROM ({greedy_match_volume})) THEN 1 ELSE 0 END AS is_control
FROM ({month_cohort}) c
