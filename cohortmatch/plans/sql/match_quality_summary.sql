-- Six-number summary of the volume match's pair differences.
SELECT min(difference) AS min, quantile_cont(difference, 0.25) AS q1, quantile_cont(difference, 0.5) AS median,
       avg(difference) AS mean, quantile_cont(difference, 0.75) AS q3, max(difference) AS max,
       count(*) FILTER (WHERE difference IS NULL) AS missing
FROM ({pair_differences})
