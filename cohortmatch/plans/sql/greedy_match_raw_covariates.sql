-- Sequential greedy matching on unscaled (volume, recruits, intent).
WITH RECURSIVE members AS (
  SELECT member_id, max(enrolled) AS enrolled, max(volume) AS v, max(recruits)::DOUBLE AS r,
         max(intent)::DOUBLE AS i
  FROM ({month_cohort}) GROUP BY member_id
), t AS (
  SELECT member_id, v, r, i, row_number() OVER (ORDER BY member_id) AS ord
  FROM members WHERE enrolled = 1
), p AS (
  SELECT member_id, v, r, i FROM members WHERE enrolled = 0
), m AS (
  SELECT 0::BIGINT AS ord, NULL::BIGINT AS treated_id, NULL::BIGINT AS control_id,
         NULL::DOUBLE AS distance, []::BIGINT[] AS used
  UNION ALL
  SELECT n.ord, n.treated_id, n.control_id, n.distance, list_append(n.used, n.control_id)
  FROM (
    SELECT m.ord + 1 AS ord, t.member_id AS treated_id, c.member_id AS control_id,
           sqrt(c.d2) AS distance, m.used
    FROM m JOIN t ON t.ord = m.ord + 1,
    LATERAL (
      SELECT p.member_id,
             (t.v - p.v) * (t.v - p.v) + (t.r - p.r) * (t.r - p.r) + (t.i - p.i) * (t.i - p.i) AS d2
      FROM p WHERE NOT list_contains(m.used, p.member_id)
      ORDER BY d2, p.v, p.r, p.i, p.member_id
      LIMIT 1
    ) c
  ) n
)
SELECT treated_id, control_id, ord::INTEGER AS match_order, distance FROM m WHERE ord > 0
