"""Batch jobs that load billing data into the zones and maintain them."""
