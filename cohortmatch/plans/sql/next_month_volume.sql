-- Next calendar month's total volume per member and month, rounded half away from zero.
WITH keys AS (SELECT DISTINCT member_id, period FROM member_months),
vals AS (SELECT DISTINCT member_id, period, total_volume FROM member_months)
SELECT k.member_id, k.period, round(v.total_volume, 0) AS next_volume
FROM keys k LEFT JOIN vals v ON v.member_id = k.member_id AND v.period = k.period + INTERVAL 1 MONTH
