"""Read Parquet inputs with an explicit schema, failing on missing columns instead of filling them with nulls.

Spark fills a column that is missing from a file with the column's default value. Setting that default to
a sentinel that never occurs in real data distinguishes a missing column from an all-null one.
"""

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rosterpost.functions.sql import literal, names_where, quote
from rosterpost.operators.columns import MissingColumnsError
from rosterpost.operators.rules import fail_where
from rosterpost.workspace import resolve_listed_file

# Spark type and sentinel for each type name. The sentinels are outside the range of real values, so
# Parquet's min/max statistics rule them out without scanning any rows.
_SENTINELS = {
    "string": (StringType(), literal("\U0010ffff absent")),
    "bigint": (LongType(), "-9223372036854775783L"),
    "timestamp_ntz": (TimestampNTZType(), "TIMESTAMP_NTZ '0001-01-01 00:00:00.000001'"),
    "boolean": (BooleanType(), "true"),
}


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema such as ``id bigint, name string`` into a mapping of column name to type."""
    return dict(column.split() for column in schema.split(","))


def with_sentinel_defaults(schema: str) -> StructType:
    """Build a read schema in which missing columns default to sentinel values."""
    fields = (
        (name, *_SENTINELS[dtype]) for name, dtype in parse_column_types(schema).items()
    )
    return StructType(
        [
            StructField(name, dtype, metadata={"EXISTS_DEFAULT": value})
            for name, dtype, value in fields
        ]
    )


def _sentinel_conditions(schema: str) -> dict[str, str]:
    """Return a SQL predicate matching each column's sentinel. Booleans have no unused value and are skipped."""
    return {
        name: f"{name} = {_SENTINELS[dtype][1]}"
        for name, dtype in parse_column_types(schema).items()
        if dtype != "boolean"
    }


def fail_on_sentinels(df: DataFrame, schema: str, table_name: str) -> DataFrame:
    """Fail on the first row from a file with missing columns, listing them all.

    ``df`` must have been read with the schema from :func:`with_sentinel_defaults`.
    """
    checks = _sentinel_conditions(schema)
    message = f"concat({literal(f'{table_name} lacks ')}, string({names_where(checks)}), ' in ', _metadata.file_path)"
    return fail_where(df, {" OR ".join(checks.values()): message})


def stored_columns(spark: SparkSession, file: str) -> list[str]:
    """Read the column names from a Parquet footer. ``file`` is a path as listed by Spark."""
    _, hadoop_path = resolve_listed_file(spark, file)
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    reader = parquet.ParquetFileReader.open(input_file)
    try:
        return [
            field.getName()
            for field in reader.getFileMetaData().getSchema().getFields()
        ]
    finally:
        reader.close()


class ParquetTable:
    """Reader for a Parquet file or a folder of Parquet files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._absent: dict[str, set[str]] = {}

    @cached_property
    def _files(self):
        return self._spark.read.schema("_ string").parquet(self._path)._jdf.inputFiles()

    @cached_property
    def headers(self) -> list[str]:
        """The column names of the first listed file."""
        return stored_columns(self._spark, self._files[0]) if len(self._files) else []

    def absent_columns(self, schema: str) -> set[str]:
        """Return the schema columns that are missing from at least one file.

        The driver reads the first file's footer and the executors check the remaining files. The
        executor check skips empty files, where missing columns are harmless.
        """
        if schema not in self._absent:
            missing = (
                parse_column_types(schema).keys() - self.headers
                if len(self._files)
                else set()
            )
            self._absent[schema] = missing | (
                self._absent_in_rows(schema) if len(self._files) > 1 else set()
            )
        return self._absent[schema]

    def lacks(self, headers: Iterable[str]) -> set[str]:
        """Return the given string columns that are missing from at least one file."""
        return self.absent_columns(", ".join(f"{header} string" for header in headers))

    def read(self, schema: str, table_name: str) -> DataFrame:
        """Read the schema's columns, raising :class:`MissingColumnsError` for ``table_name`` if any are missing."""
        if missing := self.absent_columns(schema):
            raise MissingColumnsError({table_name: missing})
        return self._spark.read.schema(schema).parquet(self._path)

    def read_text(self, headers: Mapping[str, str]) -> DataFrame:
        """Read and rename string columns. ``headers`` maps output column names to source headers."""
        return self.read(
            ", ".join(f"{header} string" for header in headers.values()), self._path
        ).toDF(*headers)

    def _absent_in_rows(self, schema: str) -> set[str]:
        df = self._spark.read.schema(with_sentinel_defaults(schema)).parquet(self._path)
        checks = _sentinel_conditions(schema)
        missing_df = (
            df.filter(" OR ".join(checks.values()))
            .selectExpr(f"explode({names_where(checks)})")
            .distinct()
        )
        missing = {name for (name,) in missing_df.collect()}
        for name in parse_column_types(schema).keys() - checks.keys():
            count_expr = f"count({quote(name)})"
            no_defaults_df = self._spark.read.schema(schema).parquet(self._path)
            if (
                df.selectExpr(count_expr).first()
                != no_defaults_df.selectExpr(count_expr).first()
            ):
                missing.add(name)
        return missing
