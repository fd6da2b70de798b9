"""End-to-end reports and jobs, each a DataFrame plan over the tables."""
