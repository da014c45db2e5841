-- uses: gcp_lossless_sums
SELECT start_date, resource_group, source_system, region, amount::DOUBLE AS amount, line_count
FROM gcp_lossless_sums
