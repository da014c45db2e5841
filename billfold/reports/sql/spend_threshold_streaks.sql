WITH red AS (
    SELECT source_system, region, start_date, sum(amount) AS spend,
           start_date - (row_number() OVER (PARTITION BY source_system, region ORDER BY start_date))::INT AS run
    FROM clean_spendings
    GROUP BY source_system, region, start_date
    HAVING sum(amount) >= 80
)
SELECT source_system, region, min(start_date) AS first_day, max(start_date) AS last_day,
       count(*)::INT AS red_days, sum(spend)::DOUBLE AS amount, max(spend)::DOUBLE AS peak
FROM red
GROUP BY source_system, region, run
