"""End-to-end jobs: catalogued checks, report loads and their reports."""
