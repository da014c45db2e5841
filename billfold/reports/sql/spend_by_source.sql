SELECT sum(amount)::DOUBLE AS sum, source_system FROM clean_spendings GROUP BY ALL
