WITH daily AS (
    SELECT source_system, resource_group, start_date, coalesce(sum(amount), 0) AS spend
    FROM clean_spendings
    GROUP BY ALL
)
SELECT source_system, resource_group, start_date, spend::DOUBLE AS amount,
       (sum(spend) OVER (PARTITION BY source_system, resource_group, date_trunc('month', start_date)
                         ORDER BY start_date))::DOUBLE AS month_to_date,
       (sum(spend) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS last_7_days,
       (sum(spend) OVER (by_day RANGE INTERVAL 30 DAYS PRECEDING))::DOUBLE AS last_31_days
FROM daily
WINDOW by_day AS (PARTITION BY source_system, resource_group ORDER BY start_date)
