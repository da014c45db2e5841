WITH daily AS (SELECT source_system, region, start_date, sum(amount) AS value FROM clean_spendings GROUP BY ALL)
SELECT source_system, region, count(*) AS points, min(start_date) AS first_time, max(start_date) AS last_time,
       first(value ORDER BY start_date)::DOUBLE AS opening_value,
       last(value ORDER BY start_date)::DOUBLE AS closing_value,
       sum(value)::DOUBLE AS total, max(value)::DOUBLE AS peak_value,
       first(start_date ORDER BY value DESC, start_date) FILTER (value IS NOT NULL) AS peak_time
FROM daily
GROUP BY ALL
