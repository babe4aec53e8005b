-- Per month: lines, lines loaded from midnight six days after month end, and their counted volume.
SELECT period, count(*) AS lines, sum(CASE WHEN late THEN 1 ELSE 0 END)::BIGINT AS late_lines,
       coalesce(sum(CASE WHEN late AND on_order = 1 THEN unit_volume * quantity END), 0.0) AS late_volume
FROM (SELECT *, loaded_at >= CAST(last_day(period) + INTERVAL 6 DAY AS TIMESTAMPTZ) AS late FROM order_lines)
GROUP BY period
