SELECT sum(amount)::DOUBLE AS value, source_system, region, start_date AS time
FROM clean_spendings
GROUP BY ALL
