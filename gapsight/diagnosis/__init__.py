"""Order-level diagnostics: why an order is a coverage gap and what would change its status."""
