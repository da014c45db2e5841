WITH accounts AS (
    SELECT source_system, min(start_date) AS first_day, max(max(start_date)) OVER () AS final_day
    FROM clean_spendings
    GROUP BY source_system
), expected AS (
    SELECT *, unnest(generate_series(first_day, final_day, INTERVAL 1 DAY))::DATE AS start_date FROM accounts
), absent AS (
    SELECT *, start_date - (row_number() OVER (PARTITION BY source_system ORDER BY start_date))::INT AS gap
    FROM expected ANTI JOIN clean_spendings USING (source_system, start_date)
)
SELECT source_system, min(start_date) AS gap_start, max(start_date) AS gap_end, count(*)::INT AS missing_days,
       bool_or(start_date = last_day(start_date)) AS has_month_end, bool_or(start_date = final_day) AS still_open
FROM absent
GROUP BY source_system, gap
