"""Writers for the CSV files delivered to report recipients."""
