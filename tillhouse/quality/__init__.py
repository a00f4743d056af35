"""Data quality: checks that return violations, assertions that fail a load on violations, and reports."""
