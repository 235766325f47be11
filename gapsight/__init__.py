"""Coverage-gap reconciliation on Spark: find service orders not covered by any contract."""

__version__ = "0.1.0"
