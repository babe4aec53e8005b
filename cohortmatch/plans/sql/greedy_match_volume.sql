-- Sequential greedy matching as a recursive query: the i-th participant (by
-- member id) takes the nearest control not yet used, ties to the smaller
-- volume and then the smaller id.
WITH RECURSIVE members AS (
  SELECT member_id, max(enrolled) AS enrolled, max(volume) AS volume
  FROM ({month_cohort}) GROUP BY member_id
), t AS (
  SELECT member_id, volume, row_number() OVER (ORDER BY member_id) AS ord
  FROM members WHERE enrolled = 1
), p AS (
  SELECT member_id, volume FROM members WHERE enrolled = 0
), r AS (
  SELECT 0::BIGINT AS ord, NULL::BIGINT AS treated_id, NULL::BIGINT AS control_id,
         NULL::DOUBLE AS distance, []::BIGINT[] AS used
  UNION ALL
  SELECT n.ord, n.treated_id, n.control_id, n.distance, list_append(n.used, n.control_id)
  FROM (
    SELECT r.ord + 1 AS ord, t.member_id AS treated_id, c.member_id AS control_id,
           abs(t.volume - c.volume) AS distance, r.used
    FROM r JOIN t ON t.ord = r.ord + 1,
    LATERAL (
      SELECT p.member_id, p.volume FROM p
      WHERE NOT list_contains(r.used, p.member_id)
      ORDER BY (t.volume - p.volume) * (t.volume - p.volume), p.volume, p.member_id
      LIMIT 1
    ) c
  ) n
)
SELECT treated_id, control_id, ord::INTEGER AS match_order, distance FROM r WHERE ord > 0
