SELECT (row_number() OVER (ORDER BY sum(amount) DESC NULLS FIRST, source_system, resource_group))::INT AS place,
       resource_group, source_system, sum(amount)::DOUBLE AS amount_sum
FROM clean_spendings
WHERE start_date BETWEEN DATE '2024-02-14' AND DATE '2024-03-15'
GROUP BY source_system, resource_group
QUALIFY place <= 5
