-- Lifetime measures of each distinct cohort member, null when absent.
SELECT m.member_id, l.member_id IS NOT NULL AS found, l.lifetime_value, l.lifetime_recruits,
       l.lifetime_intents
FROM (SELECT DISTINCT member_id FROM ({month_cohort})) m
LEFT JOIN lifetime l ON l.member_id = m.member_id
