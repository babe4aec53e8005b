-- Volume, next-month volume and retention per comparison group of the volume match.
WITH m AS (SELECT member_id, max(enrolled) AS enrolled, max(volume) AS volume FROM ({month_cohort}) GROUP BY member_id),
f AS (SELECT m.*, CASE WHEN member_id IN (SELECT control_id FROM ({greedy_match_volume})) THEN 1 ELSE 0 END AS is_control
      FROM m),
nv AS (SELECT DISTINCT member_id, total_volume FROM member_months WHERE period = DATE '{month}' + INTERVAL 1 MONTH),
o AS (SELECT f.*, round(nv.total_volume, 0) AS next_volume FROM f LEFT JOIN nv ON nv.member_id = f.member_id)
SELECT enrolled::VARCHAR || '.' || is_control::VARCHAR AS "group", count(*) AS members, avg(volume) AS mean_volume,
       avg(next_volume) AS mean_next_volume,
       sum(CASE WHEN next_volume > 0 THEN 1 ELSE 0 END) / count(*) AS retention_rate
FROM o GROUP BY 1
