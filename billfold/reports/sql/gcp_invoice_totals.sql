WITH charges AS (
    SELECT *, coalesce(list_sum([credit.amount FOR credit IN credits]), 0) AS credited FROM gcp_line_items
)
SELECT source_system, invoice.month AS invoice_month, currency, cost_type, count(*) AS line_count,
       sum(coalesce(cost, 0))::DOUBLE AS gross, sum(credited)::DOUBLE AS credit_total,
       sum(coalesce(cost, 0) + credited)::DOUBLE AS net,
       coalesce(sum(cost) FILTER (strftime(usage_start_time, '%Y%m') <> invoice.month), 0)::DOUBLE
           AS other_month_cost
FROM charges
GROUP BY ALL
