-- uses: distinct_aws_items
SELECT source_system, resource_id, sum(blended_cost)::DOUBLE AS estimated_cost,
       sum(blended_cost) / sum(sum(blended_cost)) OVER () AS estimated_share,
       (sum(sum(blended_cost)) OVER ())::DOUBLE AS total_cost
FROM distinct_aws_items
WHERE resource_id IS NOT NULL AND blended_cost > 0
GROUP BY source_system, resource_id
QUALIFY sum(blended_cost) * 1000 >= sum(sum(blended_cost)) OVER ()
