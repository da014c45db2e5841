-- uses: aws_versions, aws_winners
WITH first_load AS (
    SELECT DISTINCT ON (start_date, resource_group, source_system, region) *
    FROM aws_versions
    WHERE delivered_at < TIMESTAMPTZ '2024-03-04 00:00:00+00'
    ORDER BY delivered_at DESC, end_date, amount
)
SELECT start_date, resource_group, source_system, region, first_load.amount::DOUBLE AS old_amount,
       aws_winners.amount::DOUBLE AS new_amount, (aws_winners.amount - first_load.amount)::DOUBLE AS difference,
       aws_winners.delivered_at AS restated_at
FROM first_load JOIN aws_winners USING (start_date, resource_group, source_system, region)
WHERE first_load.amount IS DISTINCT FROM aws_winners.amount
