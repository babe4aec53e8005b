-- Each participant's nearest non-participant by volume, reuse allowed.
WITH m AS (SELECT member_id, max(enrolled) AS enrolled, max(volume) AS volume FROM ({month_cohort}) GROUP BY member_id)
SELECT treated_id, control_id, distance FROM (
  SELECT t.member_id AS treated_id, p.member_id AS control_id, abs(t.volume - p.volume) AS distance,
         row_number() OVER (PARTITION BY t.member_id
                            ORDER BY (t.volume - p.volume) * (t.volume - p.volume), p.volume, p.member_id) AS k
  FROM m t JOIN m p ON t.enrolled = 1 AND p.enrolled = 0) WHERE k = 1
