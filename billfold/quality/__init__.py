"""Data quality checks and audits for landed billing data, feed delivery and the stored zones."""
