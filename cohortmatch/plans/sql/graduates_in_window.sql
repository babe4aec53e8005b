-- Graduation badge awards within the month, one row per award.
SELECT a.account_id, a.badge_id, b.badge_title, a.awarded_on
FROM badge_awards a JOIN badges b ON a.badge_id = b.badge_id
WHERE a.badge_id = 18320 AND a.awarded_on BETWEEN DATE '{month}' AND DATE '{month_end}'
