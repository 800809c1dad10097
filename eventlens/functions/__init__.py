"""Column expressions shared by the jobs: parsing, filling and formatting."""
