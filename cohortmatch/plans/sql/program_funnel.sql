-- Members who had reached each step of the program by the end of every month after they signed up.
WITH joined AS (
  SELECT DISTINCT period, member_id FROM member_months INNER JOIN titles USING (title_code)
  WHERE is_new = 1 AND title_code != 55 AND country_code IN ({countries}) AND period IN (SELECT period_start FROM periods)
),
calendar AS (
  SELECT period_start AS month, last_day(period_start) AS month_end FROM periods
  WHERE period_start <= (SELECT max(snapshot_date) FROM program_snapshots)
)
SELECT j.period, date_diff('month', j.period, c.month)::INT AS months_after, count(*) AS signups,
  count(*) FILTER (EXISTS (FROM program_snapshots s WHERE s.member_id = j.member_id AND s.snapshot_date <= c.month_end)) AS enrolled,
  count(*) FILTER (EXISTS (FROM program_snapshots s WHERE s.member_id = j.member_id AND s.snapshot_date <= c.month_end AND s.tasks_completed >= 1)) AS tasks_1,
  count(*) FILTER (EXISTS (FROM program_snapshots s WHERE s.member_id = j.member_id AND s.snapshot_date <= c.month_end AND s.tasks_completed >= 7)) AS tasks_7,
  count(*) FILTER (EXISTS (FROM program_snapshots s WHERE s.member_id = j.member_id AND s.snapshot_date <= c.month_end AND s.tasks_completed >= 8)) AS tasks_8,
  count(*) FILTER (EXISTS (FROM program_snapshots s INNER JOIN badge_awards a ON a.account_id = CAST(s.account_id AS VARCHAR)
                           WHERE s.member_id = j.member_id AND s.snapshot_date <= c.month_end AND a.awarded_on <= c.month_end
                             AND a.badge_id = 18320 AND a.badge_id IN (SELECT badge_id FROM badges))) AS graduated
FROM joined AS j INNER JOIN calendar AS c ON c.month >= j.period
GROUP BY j.period, c.month
