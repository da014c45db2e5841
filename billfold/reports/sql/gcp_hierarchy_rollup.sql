WITH charges AS (
    SELECT *, list_distinct([ancestor.resource_name FOR ancestor IN project.ancestors]) AS nodes
    FROM gcp_line_items
), placed AS (
    SELECT project, currency, cost, unnest(if(len(nodes) > 0, nodes, [NULL])) AS node FROM charges
)
SELECT node, currency,
       min(list_min([above.display_name FOR above IN project.ancestors IF above.resource_name = node]))
           AS display_name,
       count(DISTINCT project.id) AS projects, count(*) AS line_count, coalesce(sum(cost), 0)::DOUBLE AS cost
FROM placed
GROUP BY node, currency
