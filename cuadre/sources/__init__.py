"""Readers: warehouse tables, legacy extracts, wide submissions, stored queries."""
