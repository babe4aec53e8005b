-- Months without a snapshot on their last day, with the latest file inside the month.
WITH days AS (SELECT DISTINCT snapshot_date FROM program_snapshots),
months AS (SELECT DISTINCT period_start AS month, last_day(period_start) AS month_end FROM periods
           WHERE period_start BETWEEN (SELECT date_trunc('month', min(snapshot_date)) FROM days)
                                  AND (SELECT date_trunc('month', max(snapshot_date)) FROM days))
SELECT m.month, m.month_end,
       (SELECT max(snapshot_date) FROM days WHERE snapshot_date >= m.month AND snapshot_date < m.month_end) AS latest_file
FROM months m WHERE m.month_end NOT IN (SELECT snapshot_date FROM days)
