-- What each member bought, intended and recruited in the month of sign-up and the five months after.
WITH early AS (
  SELECT DISTINCT panel.*, newer.sponsor_id
  FROM member_months AS panel INNER JOIN members AS newer USING (member_id)
),
own AS (
  SELECT m.member_id, sum(e.total_volume) AS lifetime_value, count(*) FILTER (e.intent = 1) AS lifetime_intents
  FROM members AS m INNER JOIN early AS e ON e.member_id = m.member_id
   AND e.period BETWEEN date_trunc('month', m.signup_date) AND date_trunc('month', m.signup_date) + INTERVAL 5 MONTH
  GROUP BY m.member_id
)
SELECT own.member_id, lifetime_value,
       (SELECT count(DISTINCT e.member_id) FROM early AS e INNER JOIN members AS s ON s.member_id = e.sponsor_id
        WHERE e.sponsor_id = own.member_id AND e.is_new = 1 AND e.is_active = 1
          AND e.period BETWEEN date_trunc('month', s.signup_date) AND date_trunc('month', s.signup_date) + INTERVAL 5 MONTH) AS lifetime_recruits,
       lifetime_intents
FROM own
