-- The cohort of one month: its new members, what the program knew of them at {month_end},
-- what they bought, whom they recruited, and zeros for outcomes that are not known yet.
WITH newcomer AS (
  SELECT panel.*, titles.title_rank
  FROM member_months AS panel
  INNER JOIN titles USING (title_code)
  WHERE panel.is_new = 1 AND title_code != 55
    AND panel.country_code IN ({countries})
    AND panel.period = DATE '{month}'
    AND EXISTS (FROM periods WHERE period_start = DATE '{month}')
),
graduation AS (
  SELECT award.account_id AS account_text
  FROM badge_awards AS award
  WHERE award.badge_id = 18320
    AND award.badge_id IN (SELECT badge_id FROM badges)
    AND award.awarded_on >= DATE '{month}' AND award.awarded_on <= DATE '{month_end}'
),
progress AS (
  SELECT snapshot.*, graduation.account_text IS NOT NULL AS has_badge
  FROM program_snapshots AS snapshot
  LEFT JOIN graduation ON graduation.account_text = CAST(snapshot.account_id AS VARCHAR)
  WHERE snapshot.snapshot_date = DATE '{month_end}'
),
purchase AS (
  SELECT buyer_id, count(order_id) AS orders, round(sum(spent)) AS spent
  FROM (SELECT buyer_id, order_id, sum(quantity * unit_volume) AS spent
        FROM order_lines WHERE period = DATE '{month}' AND on_order = 1
        GROUP BY ALL)
  GROUP BY buyer_id
),
recruiting AS (
  SELECT sponsor_id, count(*) AS all_new, count(*) FILTER (rank_of_recruit BETWEEN 6 AND 14) AS with_rank
  FROM (SELECT members.sponsor_id, (SELECT max(title_rank) FROM titles WHERE titles.title_code = joined.title_code) AS rank_of_recruit
        FROM member_months AS joined INNER JOIN members USING (member_id)
        WHERE joined.period = DATE '{month}' AND joined.is_new = 1 AND joined.is_active = 1)
  GROUP BY sponsor_id
)
SELECT
  n.period, n.member_id, place.country_code, place.country_name, place.region_name, n.is_active, n.is_new, n.title_rank,
  CASE WHEN n.title_rank = 6 THEN 'BA' WHEN n.title_rank IN (7, 8) THEN 'QBR/BR'
       WHEN n.title_rank BETWEEN 9 AND 14 THEN 'BP+' ELSE 'Unknown' END AS title_band,
  (progress.account_id IS NOT NULL)::INT AS enrolled, n.intent, coalesce(has_badge, false)::INT AS graduated,
  coalesce(tasks_completed >= 7, false)::INT AS tasks_7, coalesce(tasks_completed >= 1, false)::INT AS tasks_1,
  progress.account_id, progress.member_id AS program_member_id, account_created, last_login,
  tasks_started, tasks_completed, badges_received,
  ifnull(purchase.orders, 0) AS order_count, ifnull(purchase.spent, 0.0) AS volume,
  ifnull(all_new, 0) AS recruits, ifnull(with_rank, 0) AS ranked_recruits,
  0 AS is_control, 0 AS retained, 0.0::DOUBLE AS next_volume,
  0.0::DOUBLE AS lifetime_value, 0::BIGINT AS lifetime_recruits, 0::BIGINT AS lifetime_intents
FROM newcomer AS n
LEFT JOIN countries AS place ON place.country_code = n.country_code
LEFT JOIN progress ON progress.member_id = n.member_id
LEFT JOIN purchase ON purchase.buyer_id = n.member_id
LEFT JOIN recruiting ON recruiting.sponsor_id = n.member_id
