"""Pipeline stages that transform a raw corpus into training shards.

Each stage takes the Spark session, the previous stage's output, and the directory of the other tables.
All stages process texts without truncation, pass extra columns through unchanged regardless of name, and
return empty output for empty input. Rows are never dropped for having a null id or source. A null text
is scored as an empty string, is never a duplicate, matches no benchmark item and has no words. Only the
deduplication stage collapses duplicate rows.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from rosterpost.llm.decontamination import drop_contaminated
from rosterpost.llm.frames import settle
from rosterpost.llm.mixing import apply_mix_plan
from rosterpost.llm.ngram_join import JaccardConfig, drop_near_duplicates
from rosterpost.llm.quality import drop_low_quality
from rosterpost.llm.queries import (
    MIX_BUDGET,
    N_SHARDS,
    fit_quality_model,
    plan_source_mix,
    read_table,
)
from rosterpost.llm.sharding import assign_shards

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model. Keep all of them if either label class is missing."""
    weights, _, threshold = fit_quality_model(spark, sf_dir, docs)
    return drop_low_quality(docs, weights, threshold)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, JaccardConfig(n_words=5, min_similarity=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampling emits duplicate rows."""
    _, plan = plan_source_mix(docs)
    return apply_mix_plan(docs, plan, MIX_BUDGET)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names."""
    return assign_shards(docs, N_SHARDS, offsets=False)


def run_stages(
    spark: SparkSession, sf_dir: str, stages: Iterable[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages on the documents in ``sf_dir``, materializing each result as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
