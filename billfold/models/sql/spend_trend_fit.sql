WITH daily AS (
    SELECT source_system, resource_group, start_date, sum(amount) AS spend,
           start_date - max(start_date) OVER (PARTITION BY source_system, resource_group) AS day
    FROM clean_spendings
    WHERE amount IS NOT NULL
    GROUP BY source_system, resource_group, start_date
)
SELECT source_system, resource_group, count(*)::INT AS points, max(start_date) AS last_day,
       if(min(spend) = max(spend), 0, regr_slope(spend, day)) AS slope, avg(spend) AS mean_amount,
       regr_intercept(spend, day) AS fitted_last,
       if(min(spend) = max(spend), NULL, regr_r2(spend, day)) AS r_squared
FROM daily
GROUP BY ALL
HAVING count(*) >= 14
