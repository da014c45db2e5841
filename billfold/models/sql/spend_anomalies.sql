WITH compared AS (
    SELECT start_date, resource_group, source_system, region, amount::DOUBLE AS amount,
           (count(*) OVER recent)::INT AS history_days,
           min(amount) OVER recent = max(amount) OVER recent AS is_constant,
           if(is_constant, (min(amount) OVER recent)::DOUBLE, avg(amount) OVER recent) AS baseline,
           if(is_constant, 0, stddev_samp(amount) OVER recent) AS spread
    FROM clean_spendings
    WHERE clean_spendings.amount IS NOT NULL
    WINDOW recent AS (PARTITION BY source_system, resource_group, region ORDER BY start_date
                      RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT * EXCLUDE (is_constant), if(amount > baseline, 'up', 'down') AS direction
FROM compared
WHERE history_days >= 14 AND abs(amount - baseline) > 3 * spread
