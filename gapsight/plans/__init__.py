"""Logical plans shared by the jobs: partner orders, coverage, gap classification and the report."""
