"""Reading raw inputs and stored tables, parsing delivered CSV files, writing and exporting."""
