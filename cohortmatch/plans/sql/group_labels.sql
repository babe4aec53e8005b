-- Cohort rows labelled by enrolled and control flags joined with a dot.
SELECT member_id, enrolled, is_control, enrolled::VARCHAR || '.' || is_control::VARCHAR AS "group"
FROM ({control_flags})
