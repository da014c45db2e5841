WITH periods AS (
    SELECT source_system, resource_group, region,
           coalesce(sum(amount) FILTER (start_date BETWEEN '2024-01-14' AND '2024-02-13'), 0) AS earlier,
           coalesce(sum(amount) FILTER (start_date BETWEEN '2024-02-14' AND '2024-03-15'), 0) AS later
    FROM clean_spendings
    GROUP BY ALL
)
SELECT source_system,
       (row_number() OVER (same_account ORDER BY abs(later - earlier) DESC, resource_group, region))::INT AS place,
       resource_group, region, earlier::DOUBLE AS previous_amount, later::DOUBLE AS current_amount,
       (later - earlier)::DOUBLE AS difference,
       (sum(later - earlier) OVER same_account)::DOUBLE AS account_difference
FROM periods
WHERE later <> earlier
WINDOW same_account AS (PARTITION BY source_system)
QUALIFY place <= 5
