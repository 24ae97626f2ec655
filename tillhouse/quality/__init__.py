"""Data quality checks that detect invalid rows and explain their impact on the reports."""
