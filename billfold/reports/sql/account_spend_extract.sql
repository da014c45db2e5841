SELECT start_date, resource_group, source_system, region, end_date, tags, amount::DOUBLE AS amount
FROM clean_spendings
WHERE source_system = 'gcloud' AND start_date BETWEEN DATE '2024-02-14' AND DATE '2024-03-15'
