-- uses: aws_winners
SELECT start_date, resource_group, source_system, region,
       if(stored.id IS NULL, loaded.end_date, stored.end_date) AS end_date, stored.tags,
       if(loaded.versions IS NULL, stored.amount, loaded.amount)::DOUBLE AS amount,
       CASE WHEN stored.id IS NULL THEN 'inserted'
            WHEN loaded.versions IS NULL THEN 'untouched'
            ELSE 'updated' END AS action
FROM clean_spendings AS stored
FULL JOIN (SELECT * FROM aws_winners WHERE source_system = 'aws_second') AS loaded
    USING (start_date, resource_group, source_system, region)
