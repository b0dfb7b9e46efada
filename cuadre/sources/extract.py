"""Legacy warehouse extracts.

An extract is a header CSV written by the legacy warehouse: the cut-off date
first, then keys and measures in the order the extract's query produced them.
``read_extract`` reads such files; ``type_extract`` gives the same typing to
extracts that were landed as text columns of a table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadre.operators.reconcile import DATE_TEXT_PATTERN, doubles_to_decimal, normalize_cutoff

# Typed layout of a balances extract: the columns and types that CSV type
# inference yields for it, with doubles already widened to decimal(29,2).
BALANCES_EXTRACT_SCHEMA = (
    "tie_fecha date, entity_type int, entity_code int, office_code int, "
    "product_code string, vintage int, principal decimal(29,2), "
    "past_due decimal(29,2), loans bigint"
)

# The text columns of a balances extract, in delivery order.
BALANCES_EXTRACT_COLUMNS = (
    "tie_fecha",
    "entity_type",
    "entity_code",
    "office_code",
    "product_code",
    "vintage",
    "principal",
    "past_due",
    "loans",
)


def read_extract(
    spark: SparkSession, path: str, schema: str | T.StructType | None = None, **options
) -> DataFrame:
    """Read a header CSV extract and normalise it for reconciliation.

    Without ``schema`` the types are inferred (an extra pass over the files);
    giving one skips inference.  Quoted fields may span lines and a doubled
    quote inside a quoted field stands for one quote.  Doubles become
    decimal(29,2) and the first column becomes ``cutoff_date`` of type date.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", ",")
        .option("multiLine", True)
        .option("escape", '"')
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return normalize_cutoff(doubles_to_decimal(reader.csv(path)))


def _fields(schema: str | T.StructType) -> list[T.StructField]:
    return (T._parse_datatype_string(schema) if isinstance(schema, str) else schema).fields


def parsed(text: Column, dtype: T.DataType) -> Column:
    """A captured text as ``dtype``; NULL where it is empty or does not parse."""
    if isinstance(dtype, T.StringType):
        return text
    value = F.trim(text).try_cast(dtype)
    return F.when(F.trim(text).rlike(DATE_TEXT_PATTERN), value) if isinstance(dtype, T.DateType) else value


def is_unreadable(text: Column, dtype: T.DataType) -> Column:
    """Whether a field is present but does not parse. A date must also be present."""
    if isinstance(dtype, T.StringType):
        return F.lit(False)
    bad = parsed(text, dtype).isNull()
    return bad if isinstance(dtype, T.DateType) else bad & text.isNotNull() & (F.trim(text) != F.lit(""))


def type_extract(text: DataFrame, schema: str | T.StructType, required=()) -> DataFrame:
    """Cast the text columns named in ``schema`` to its types.

    Numbers are read from trimmed text, so ``007`` gives 7; text that is
    empty or does not parse gives NULL, as a CSV reader in permissive mode
    does.  String columns keep their text, blanks included.  Dates accept a
    trailing time, which is dropped.  An unreadable value in a ``required``
    column fails the job that reads it, so nothing is stored from it.
    """
    cols = []
    for f in _fields(schema):
        c = F.col(f.name)
        value = parsed(c, f.dataType)
        if f.name in required:
            reason = F.concat(F.lit(f"{f.name} cannot be read: "), F.coalesce(c, F.lit("(null)")))
            value = F.when(is_unreadable(c, f.dataType), F.raise_error(reason).cast(f.dataType)).otherwise(value)
        cols.append(value.alias(f.name))
    return text.select(*cols)


@dataclass
class Extract:
    """A delivered extract: its fields as text, and the types they should have."""

    text: DataFrame
    schema: str = BALANCES_EXTRACT_SCHEMA

    @property
    def text_date(self) -> str:
        """Name of the cut-off date among the delivered fields: the first one."""
        return _fields(self.schema)[0].name

    def typed(self, required=()) -> DataFrame:
        """Typed columns, the first one as ``cutoff_date``."""
        return normalize_cutoff(type_extract(self.text, self.schema, required))


def read_extract_text(spark: SparkSession, path: str, schema: str = BALANCES_EXTRACT_SCHEMA) -> Extract:
    """Header CSV files of one extract, every field kept as text so that unreadable ones can be told from empty ones.

    Quoted fields keep commas, quotes, line breaks and outer blanks.  A file whose header
    names other columns, or a line with too few or too many fields, fails the read.
    """
    names = ", ".join(f"{f.name} string" for f in _fields(schema))
    reader = spark.read.schema(names).option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
    return Extract(reader.option("multiLine", True).option("escape", '"').csv(path), schema)


def summarise_extracts(text: DataFrame, by: str, schema: str = BALANCES_EXTRACT_SCHEMA) -> DataFrame:
    """Per extract, named by column ``by``: its rows and the columns that hold unreadable values."""
    flags = [F.when(F.max(is_unreadable(F.col(f.name), f.dataType)), F.lit(f.name)) for f in _fields(schema)]
    return text.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), F.array_compact(F.array(*flags)).alias("unreadable"))


def landed_extract(legacy: DataFrame, check_id: int) -> Extract:
    """One check's extract among the landed legacy balances."""
    return Extract(legacy.where(F.col("check_id") == F.lit(check_id)))


def balances_extract(legacy: DataFrame, check_id: int) -> DataFrame:
    """One check's extract from the landed legacy balances, typed and normalised."""
    return landed_extract(legacy, check_id).typed()
