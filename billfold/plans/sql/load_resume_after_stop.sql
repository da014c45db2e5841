-- uses: aws_winners
SELECT start_date, resource_group, source_system, region, end_date, amount::DOUBLE AS amount,
       versions AS conform_rows
FROM aws_winners
