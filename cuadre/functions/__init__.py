"""Column expressions shared by the reconciliation and loading jobs."""
