"""Loading input tables with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercash.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail when the file does not carry the declared columns and types."""
    declared = SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"{field.name}: {found[field.name].simpleString()} "
                f"!= {field.dataType.simpleString()}")
    extra = sorted(set(found) - {f.name for f in declared.fields})
    if extra:
        problems.append(f"unexpected columns {extra}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df


def read_table(spark: SparkSession, root: str, name: str, strict: bool = True) -> DataFrame:
    """Read one Parquet table, checking it against its declared schema.

    Reading is lazy: only the columns a plan uses reach the scan
    (``ReadSchema``) and its filters are pushed down (``PushedFilters``).
    """
    df = spark.read.parquet(table_path(root, name))
    if strict and name in SCHEMAS:
        check_schema(df, name)
        df = df.select([f.name for f in SCHEMAS[name].fields])
    return df


class Tables:
    """Named access to the tables under one folder, read once per name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


class FrameTables(Tables):
    """Tables given as DataFrames, for callers that already hold them."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        super().__init__(spark, "")
        self._cache = dict(frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            raise KeyError(f"table {name} was not given")
        return self._cache[name]
