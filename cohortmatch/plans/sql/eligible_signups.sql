-- The month's eligible new sign-ups with their title rank.
SELECT mm.period, mm.member_id, mm.total_volume, mm.is_new, mm.title_code, mm.intent,
       mm.country_code, mm.is_active, t.title_rank
FROM member_months mm
JOIN titles t ON mm.title_code = t.title_code
JOIN periods p ON mm.period = p.period_start
WHERE mm.period = DATE '{month}' AND mm.is_new = 1 AND mm.country_code IN ({countries})
  AND mm.title_code IS NOT NULL AND mm.title_code <> 55
