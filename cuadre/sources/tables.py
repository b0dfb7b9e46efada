"""Access to the Parquet tables of one warehouse folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Tables used by the reconciliation jobs.
RECONCILIATION_TABLES = ("check_catalog", "legacy_balances", "migrated_balances")

# Tables used by the report loader: the wide rows, the seven dimensions and the
# batch registry.
LOADING_TABLES = (
    "report_rows",
    "format_versions",
    "entities",
    "format_columns",
    "capture_units",
    "unit_lines",
    "unit_column_types",
    "cell_types",
    "batch_registry",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def is_absent(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been stored at its path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def register_views(spark: SparkSession, root: str, names) -> None:
    """Expose tables as temporary views so stored SQL can name them."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
