-- Pairs naming each control of the volume match.
SELECT control_id, count(*) AS uses FROM ({greedy_match_volume}) GROUP BY control_id
