"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterpost.functions.sql import quote, struct
from rosterpost.operators.components import connected_components
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.joins import enrich
from rosterpost.workspace import materialize

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Text is processed one megabyte at a time, so larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4MB",
}


def _named(columns: dict[str, str | Column]) -> list[Column]:
    return [
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]


def pack_columns(df: DataFrame, /, **working_cols: str | Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the working columns."""
    return df.select(*_named({"row": struct(df.columns), **working_cols}))


def unpack_columns(packed_df: DataFrame, /, **result_cols: str | Column) -> DataFrame:
    """Restore the columns nested by :func:`pack_columns` and append the results, replacing any of the same name."""
    original_cols = (
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return packed_df.select(
        *_named({name: f"row.{quote(name)}" for name in original_cols} | result_cols)
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and clean up its upstream shuffle files.

    This limits a multi-step job's local disk usage to that of its largest step rather than the sum of all steps.
    """
    conf = df.sparkSession.conf
    original_settings = {name: conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected and ordered by content hash."""
    return df.orderBy(F.xxhash64(*map(quote, df.columns))).limit(max_rows)


def with_components(members: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Assign rows with an ``id`` and a content ``key`` to connected components, given the edges between keys.

    Adds ``component``, the component's label, and ``component_id``, its lowest ID. A row with a null key has
    no component and uses its own ID. Components are only labelled, never collected, so they can be any size.
    """
    labels_df = connected_components(edges_df).selectExpr("node AS key", "component")
    keys_df = aggregate(members.filter("key IS NOT NULL"), ["key"], id="min(id)").join(
        labels_df, "key", "left"
    )
    keys_df = settle(
        keys_df.selectExpr("key", "id", "coalesce(component, key) AS component")
    )
    lookup_df = enrich(
        keys_df.drop("id"),
        aggregate(keys_df, ["component"], component_id="min(id)"),
        ["component"],
    )
    return enrich(members, lookup_df, ["key"]).withColumn(
        "component_id", F.expr("coalesce(component_id, id)")
    )
