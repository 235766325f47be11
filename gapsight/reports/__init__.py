"""Jobs that publish, repair and reload the daily gap reports."""
