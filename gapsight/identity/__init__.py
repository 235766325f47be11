"""Entity resolution jobs that match appliances, customers and accounts across different keys."""
