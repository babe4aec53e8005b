-- Eligible sign-ups per title band.
SELECT CASE WHEN title_rank = 6 THEN 'BA' WHEN title_rank IN (7, 8) THEN 'QBR/BR'
            WHEN title_rank BETWEEN 9 AND 14 THEN 'BP+' ELSE 'Unknown' END AS title_band,
       count(*) AS members
FROM ({eligible_signups}) GROUP BY 1
