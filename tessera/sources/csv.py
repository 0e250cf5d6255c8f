"""CSV exports read as typed tables.

Spark's CSV reader accepts one null marker. Exports often use several ('NA',
'N/A', 'null', '#VALUE!', ...), so columns are read as text, every listed
marker becomes null, and each column is then converted to its declared type
with a conversion that gives null, not an error, on unreadable text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import strip

# Text read as missing by default: the usual markers of spreadsheet and
# dataframe exports.
MISSING_MARKERS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                   "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def _typed(c: Column, dtype: T.DataType, date_format: str | None, timestamp_format: str | None) -> Column:
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.DateType):
        return F.try_to_date(strip(c), date_format) if date_format else strip(c).try_cast("date")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        ts = F.try_to_timestamp(strip(c), F.lit(timestamp_format)) if timestamp_format else strip(c).try_cast(dtype)
        return ts.cast(dtype)
    return strip(c).try_cast(dtype)


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType | None = None,
             na_values: Sequence[str] = (), default_na: bool = True, date_format: str | None = None,
             timestamp_format: str | None = None, options: Mapping[str, str] | None = None) -> DataFrame:
    """CSV files with a header line. `schema` names the columns' types (by
    position); without it every column stays text. Values equal to a marker of
    `na_values` (plus MISSING_MARKERS when `default_na`) become null before the
    conversion; text that does not convert becomes null."""
    r = spark.read.option("header", "true").option("escape", '"').option("multiLine", "false")
    for k, v in (options or {}).items():
        r = r.option(k, v)
    raw = r.csv(path, inferSchema=False)
    markers = list(na_values) + (list(MISSING_MARKERS) if default_na else [])
    st = None
    if schema is not None:
        st = schema if isinstance(schema, T.StructType) else T.DataType.fromDDL(schema)
        if len(st.fields) != len(raw.columns):
            raise ValueError(f"schema has {len(st.fields)} columns, the file {len(raw.columns)}")
    cols = []
    for i, name in enumerate(raw.columns):
        c = F.col(f"`{name}`")
        if markers:
            c = F.when(~F.coalesce(c.isin(*markers), F.lit(False)), c)
        if st is not None:
            f = st.fields[i]
            c = _typed(c, f.dataType, date_format, timestamp_format).alias(f.name)
        else:
            c = c.alias(name)
        cols.append(c)
    return raw.select(*cols)
