-- Rows, mean intent and mean volume of enrolled and non-enrolled cohort rows.
SELECT enrolled, count(*) AS rows, avg(intent) AS mean_intent, avg(volume) AS mean_volume
FROM ({month_cohort}) GROUP BY enrolled
