-- params: countries=1, 2, 6, 13, 37, 38
-- Distinct cohort members and enrolled members per country and region.
SELECT country_code, country_name, region_name, count(DISTINCT member_id) AS members,
       count(DISTINCT CASE WHEN enrolled = 1 THEN member_id END) AS enrolled
FROM ({month_cohort}) GROUP BY country_code, country_name, region_name
