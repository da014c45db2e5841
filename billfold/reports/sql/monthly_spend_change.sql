-- uses: monthly_service_spend
SELECT this.source_system, this.resource_group, this.month, this.spend::DOUBLE AS amount,
       earlier.spend::DOUBLE AS previous_amount, (this.spend - earlier.spend)::DOUBLE AS difference,
       (this.spend - earlier.spend) / nullif(abs(earlier.spend), 0) AS growth
FROM monthly_service_spend AS this
LEFT JOIN monthly_service_spend AS earlier
    ON earlier.source_system = this.source_system AND earlier.resource_group = this.resource_group
   AND earlier.month + INTERVAL 1 MONTH = this.month
