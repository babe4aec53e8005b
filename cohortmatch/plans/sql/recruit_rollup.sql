-- Per sponsor and month: new active recruits and those ranked 6 to 14.
SELECT m.sponsor_id, mm.period, count(*) AS recruits,
       sum(CASE WHEN t.title_rank BETWEEN 6 AND 14 THEN 1 ELSE 0 END)::BIGINT AS ranked_recruits
FROM members m
JOIN member_months mm ON m.member_id = mm.member_id
LEFT JOIN titles t ON mm.title_code = t.title_code
WHERE mm.period = DATE '{month}' AND mm.is_new = 1 AND mm.is_active = 1 AND m.sponsor_id IS NOT NULL
GROUP BY m.sponsor_id, mm.period
