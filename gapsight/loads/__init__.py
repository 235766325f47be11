"""Batch loads that keep the order, contract and case tables up to date."""
