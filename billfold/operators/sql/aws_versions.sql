-- The valid AWS groups under their clean key.
-- uses: parsed_aws_groups
SELECT * REPLACE (coalesce(region, 'region') AS region) FROM parsed_aws_groups WHERE reason IS NULL
