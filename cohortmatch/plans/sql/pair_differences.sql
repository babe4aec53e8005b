-- Treated minus control first-month volume of each volume-matched pair, 2 places, halves to even.
WITH m AS (SELECT member_id, max(volume) AS volume FROM ({month_cohort}) GROUP BY member_id)
SELECT p.treated_id, p.control_id, p.match_order, t.volume AS treated_volume, c.volume AS control_volume,
       round_even(t.volume - c.volume, 2) AS difference
FROM ({greedy_match_volume}) p JOIN m t ON t.member_id = p.treated_id JOIN m c ON c.member_id = p.control_id
