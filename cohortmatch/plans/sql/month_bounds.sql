-- First and last calendar day of each commission month.
SELECT DISTINCT period_start AS month_start, last_day(period_start) AS month_end FROM periods
