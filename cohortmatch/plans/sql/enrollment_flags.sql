-- Program flags of every cohort row.
SELECT member_id, enrolled, graduated, tasks_7, tasks_1 FROM ({month_cohort})
