-- Spend per account, service and month, with unknown amounts as zero.
SELECT source_system, resource_group, date_trunc('month', start_date)::DATE AS month,
       coalesce(sum(amount), 0) AS spend
FROM clean_spendings
GROUP BY ALL
