"""Reference SQL for the jobs, kept beside them as ``.sql`` files in ``sql/``.

Each statement says, in plain SQL over the warehouse tables registered as
views under their own names, what one job returns.  Some statements build on
a shared base (the loaded facts, or a check's classified pairings), named in
their ``FROM`` clause; ``queries()`` puts the base in front as a ``WITH``.
The test suite runs these statements with DuckDB and compares their results
with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"

# Shared bases: name used in FROM clauses, and the chain of files defining it.
BASES = {
    "facts": ["loaded_cell_facts"],
    "pairings": ["portfolio_check_pairings"],
    "rendered": ["portfolio_check_pairings", "pairings_rendered"],
    "stored": ["portfolio_check_pairings", "pairings_rendered", "pairings_stored"],
    "resolved": ["resolved_report_cells"],
    "cells": ["report_cells"],
    "three_checks": ["portfolio_check_pairings", "arrears_check_pairings", "risk_check_pairings"],
    "four_checks": [
        "portfolio_check_pairings",
        "arrears_check_pairings",
        "portfolio_check_103_classified",
        "risk_check_pairings",
    ],
}
_BASE_NAMES = {
    "loaded_cell_facts": "facts",
    "portfolio_check_pairings": "pairings",
    "pairings_rendered": "rendered",
    "pairings_stored": "stored",
    "resolved_report_cells": "resolved",
    "report_cells": "resolved_src",
    "arrears_check_pairings": "arrears_pairings",
    "risk_check_pairings": "risk_pairings",
    "portfolio_check_103_classified": "check_103_pairings",
}

# Job name -> (base or None, file).
JOB_SQL: dict[str, tuple[str | None, str]] = {
    "late_rows": (None, "late_report_rows"),
    "slice_inventory": (None, "slice_inventory"),
    "submission_ids": (None, "slice_submission_ids"),
    "delivery_gaps": (None, "missed_delivery_periods"),
    "duplicate_report_rows": (None, "repeated_report_rows"),
    "resubmitted_files": (None, "resubmitted_files"),
    "resubmission_changes": ("cells", "resubmitted_cell_changes"),
    "vintage_arrears_curves": (None, "vintage_past_due_by_age"),
    "registry_conflicts": (None, "registry_conflicts"),
    "unregistered_files": (None, "unregistered_files"),
    "dimension_gaps": (None, "format_version_gaps"),
    "dimension_overlaps": (None, "dimension_overlaps"),
    "effective_dated_lookup": (None, "format_version_on_cutoff"),
    "dimension_lookup": (None, "entity_ids"),
    "unpivot_cells": (None, "report_cells"),
    "cast_wide_columns": (None, "wide_columns_as_numbers"),
    "decode_packed_date": (None, "packed_first_column_dates"),
    "dropped_cells_by_format": (None, "cells_without_format_version"),
    "extract_profile": (None, "extract_column_profile"),
    "normalize_cutoff": (None, "arrears_extract_dates"),
    "read_extract": (None, "portfolio_extract_typed"),
    "doubles_to_decimal": (None, "migrated_balances_decimal"),
    "templated_query": (None, "portfolio_target_on_date"),
    "check_definitions": (None, "check_catalog_definitions"),
    "reconcile_check": (None, "portfolio_check_pairings"),
    "classify_status": (None, "arrears_check_pairings"),
    "tolerance_compare": ("pairings", "pairings_measure_flags"),
    "missing_rows": ("pairings", "pairings_missing_flag"),
    "extra_rows": ("pairings", "pairings_extra_flag"),
    "tolerance_sweep": ("pairings", "pairings_tolerance_sweep"),
    "side_by_side": ("pairings", "pairings_rendered"),
    "backfill_extra": ("rendered", "pairings_backfilled"),
    "stamp_lineage": ("rendered", "pairings_stored"),
    "run_check": ("rendered", "pairings_stored"),
    "write_partitioned": ("rendered", "pairings_stored"),
    "filter_slice": ("stored", "pairings_stored_mid_year"),
    "append_partition": ("stored", "pairings_stored_two_runs"),
    "write_multi_date": ("stored", "pairings_stored_partitions"),
    "distinct_cutoffs": ("stored", "pairings_cutoff_dates"),
    "load_report": ("facts", "facts_all"),
    "reload_report_slices": ("facts", "facts_all"),
    "cell_totals_by_unit": ("facts", "facts_by_unit_column"),
    "entity_type_totals": ("facts", "facts_by_entity_type"),
    "unresolved_cells": ("facts", "facts_unresolved_ids"),
    "facts_per_batch": ("facts", "facts_by_batch"),
    "line_value_history": ("facts", "facts_line_history"),
    "delete_slice": ("facts", "facts_outside_busiest_slice"),
    "cell_value_outliers": ("facts", "facts_amount_outliers"),
    "resolve_dimensions": ("resolved", "resolved_cells_listed"),
    "route_typed_values": ("resolved", "typed_cell_values"),
    "invalid_cell_values": ("resolved", "invalid_typed_cells"),
    "latest_submission_rows": (None, "latest_submission_rows"),
    "sibling_cell_lookup": ("cells", "sibling_first_columns"),
    "outer_key_join": (None, "portfolio_check_103_pairings"),
    "assign_batch_ids": (None, "file_batch_ids"),
    "load_report_slice": ("facts", "facts_busiest_slice"),
    "slice_semi_join": ("facts", "facts_two_busiest_slices"),
    "submission_scan": (None, "busiest_entity_slice_rows"),
    "validate_extract": (None, "extract_row_problems"),
    "mismatch_amounts": ("three_checks", "mismatch_principal_differences"),
    "duplicate_keys_report": (None, "repeated_reconciliation_keys"),
    "check_status_summary": ("four_checks", "stored_status_summary"),
    "partition_counts": ("four_checks", "stored_partition_rows"),
}


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _strip(text: str) -> str:
    return "\n".join(l for l in text.splitlines() if not l.lstrip().startswith("--")).strip()


def on_base(base: str | None, text: str) -> str:
    """A statement with the chain of its base in front."""
    outer = _strip(text)
    if base is None:
        return outer
    ctes = [f"{_BASE_NAMES[f]} AS (\n{_strip(sql_text(f))}\n)" for f in BASES[base]]
    if outer[:4].upper() == "WITH":
        return "WITH " + ",\n".join(ctes) + ",\n" + outer[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + outer


def compose(base: str | None, name: str) -> str:
    """The statement of file ``name``, with the chain of its base in front."""
    return on_base(base, sql_text(name))


def queries() -> dict[str, str]:
    return {job: compose(base, name) for job, (base, name) in JOB_SQL.items()}
