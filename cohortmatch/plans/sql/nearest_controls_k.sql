-- Each participant's five nearest non-participants on raw covariates.
WITH m AS (SELECT member_id, max(enrolled) AS enrolled, max(volume) AS v, max(recruits)::DOUBLE AS r,
                  max(intent)::DOUBLE AS i FROM ({month_cohort}) GROUP BY member_id),
d AS (SELECT t.member_id AS treated_id, p.member_id AS control_id, p.v, p.r, p.i,
             (t.v - p.v) * (t.v - p.v) + (t.r - p.r) * (t.r - p.r) + (t.i - p.i) * (t.i - p.i) AS d2
      FROM m t JOIN m p ON t.enrolled = 1 AND p.enrolled = 0)
SELECT treated_id, k::INTEGER AS rank, control_id, sqrt(d2) AS distance FROM (
  SELECT *, row_number() OVER (PARTITION BY treated_id ORDER BY d2, v, r, i, control_id) AS k FROM d)
WHERE k <= 5
