-- Program progress as of exactly the month-end snapshot day.
SELECT account_id, member_id, account_created, last_login, tasks_started, tasks_completed,
       badges_received
FROM program_snapshots WHERE snapshot_date = DATE '{month_end}'
