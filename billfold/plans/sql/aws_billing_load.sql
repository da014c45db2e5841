-- uses: aws_winners
SELECT start_date, resource_group, source_system, region,
       if(stored.id IS NULL, loaded.end_date, stored.end_date) AS end_date, stored.tags,
       if(loaded.versions IS NULL, stored.amount, loaded.amount)::DOUBLE AS amount
FROM clean_spendings AS stored
FULL JOIN aws_winners AS loaded USING (start_date, resource_group, source_system, region)
