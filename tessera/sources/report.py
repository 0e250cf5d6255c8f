"""Named sets of result tables, written side by side (the workbook sheets of a
report), and read back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_path


def write_report(tables: Mapping[str, DataFrame], path: str, fmt: str = "parquet",
                 mode: str = "errorifexists", options: Mapping[str, str] | None = None,
                 concurrent: int = 4) -> dict[str, str]:
    """Write each table to `path/<name>`; returns the folder of each table.
    CSV output gets a header line. By default a table that already exists is
    an error, never replaced; pass mode="overwrite" to replace. The tables
    are independent, so up to `concurrent` of their write jobs are submitted
    at once and share the cluster; an error in any write is raised."""
    def write(name: str, df: DataFrame) -> str:
        w = df.write.format(fmt).mode(mode)
        if fmt == "csv":
            w = w.option("header", "true")
        for k, v in (options or {}).items():
            w = w.option(k, v)
        target = f"{path.rstrip('/')}/{name}"
        w.save(target)
        return target

    if concurrent <= 1 or len(tables) <= 1:
        return {name: write(name, df) for name, df in tables.items()}
    with ThreadPoolExecutor(max_workers=min(concurrent, len(tables))) as pool:
        futures = {name: pool.submit(write, name, df) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def read_report(spark: SparkSession, path: str, names: Sequence[str], fmt: str = "parquet") -> dict[str, DataFrame]:
    r = spark.read.format(fmt)
    if fmt == "csv":
        r = r.option("header", "true")
    return {n: r.load(f"{path.rstrip('/')}/{n}") for n in names}


def report_listing(spark: SparkSession, path: str, names: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """One row per written table: its name, row and column counts, counted by
    Spark from the written files, and the folder it lies in."""
    parts = []
    for n, df in read_report(spark, path, names, fmt).items():
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(n).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"),
            F.lit(f"{path.rstrip('/')}/{n}").alias("path")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish(path: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Write the tables as one report under `path` and list them."""
    write_report(tables, path)
    return report_listing(next(iter(tables.values())).sparkSession, path, list(tables))


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a Parquet table at `path` and return the table read back:
    a plan that several later steps read is computed once, and its lineage ends
    at the written files."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class Scratch:
    """Written tables that only one computation needs. The folder is the
    object's own, made under the shared working folder, and goes at the end of
    the `with` block: nothing read from it may be used after that."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._path, self._tables = spark, work_path(spark, name), 0

    def __enter__(self) -> Scratch:
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        """`df` written and read back."""
        self._tables += 1
        return staged(df, f"{self._path}/{self._tables}")

    def __exit__(self, *_) -> None:
        folder = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        folder.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
