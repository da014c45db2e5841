SELECT grouping(source_system) = 1 AS is_total, source_system, sum(amount)::DOUBLE AS sum,
       sum(amount) / nullif((SELECT sum(amount) FROM clean_spendings), 0) AS share
FROM clean_spendings
GROUP BY ROLLUP (source_system)
HAVING count(*) > 0
