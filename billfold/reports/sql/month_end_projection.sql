SELECT source_system,
       coalesce(sum(amount) FILTER (start_date >= DATE '2024-03-01'), 0)::DOUBLE AS month_to_date,
       coalesce(sum(amount) FILTER (start_date <= DATE '2024-02-15'), 0)::DOUBLE AS previous_to_date,
       coalesce(sum(amount) FILTER (start_date < DATE '2024-03-01'), 0)::DOUBLE AS previous_month,
       month_to_date * 31 / 15 AS projected,
       CASE WHEN previous_month > 0 THEN projected / previous_month END AS projected_ratio
FROM clean_spendings
WHERE start_date BETWEEN DATE '2024-02-01' AND DATE '2024-03-15'
GROUP BY source_system
