-- uses: gcp_picked_sums
SELECT start_date, resource_group, source_system, region,
       if(stored.id IS NULL, loaded.end_date, stored.end_date) AS end_date,
       if(stored.id IS NULL, loaded.tags, stored.tags) AS tags,
       if(loaded.wins, loaded.amount, stored.amount)::DOUBLE AS amount
FROM clean_spendings AS stored
FULL JOIN (SELECT * FROM gcp_picked_sums WHERE wins) AS loaded
    USING (start_date, resource_group, source_system, region)
