"""Spend reports over the clean zone and the providers' line items."""
