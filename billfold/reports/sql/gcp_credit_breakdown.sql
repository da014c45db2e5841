WITH charges AS (
    SELECT row_number() OVER () AS charge, source_system, service.description AS service, currency, credits,
           coalesce(cost, 0) AS charged,
           sum(coalesce(cost, 0)) OVER (PARTITION BY source_system, service.description, currency) AS whole
    FROM gcp_line_items
), kinds AS (
    SELECT charge, source_system, service, currency, charged, whole, credit.type AS credit_type,
           count(*) AS elements, sum(coalesce(credit.amount, 0)) AS credited
    FROM (SELECT *, unnest(credits) AS credit FROM charges)
    WHERE credit IS NOT NULL
    GROUP BY ALL
)
SELECT source_system, service, currency, credit_type, sum(elements)::BIGINT AS credit_count,
       sum(credited)::DOUBLE AS credit_total, sum(charged)::DOUBLE AS covered_cost,
       min(whole)::DOUBLE AS service_cost, sum(charged) / nullif(min(whole), 0) AS coverage
FROM kinds
GROUP BY ALL
