"""Queries that run each corpus operator with production settings on the full tables in a folder."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rosterpost.functions.sql import literals
from rosterpost.llm import mixing, quality
from rosterpost.llm.decontamination import flag_contamination
from rosterpost.llm.embedding_dedup import link_embeddings
from rosterpost.llm.frames import settle
from rosterpost.llm.labels import IS_HELD_OUT, training_labels
from rosterpost.llm.ngram_join import JaccardConfig, find_similar_groups
from rosterpost.llm.sharding import RECORD_BYTES, assign_shards
from rosterpost.llm.span_labels import spans_from_labels
from rosterpost.llm.token_counts import count_tokens
from rosterpost.llm.toxicity import fit_tagger, tag_toxicity
from rosterpost.llm.url_filters import apply_url_rules
from rosterpost.operators.ordering import number_rows

# Weights are assigned round-robin to sources sorted by name.
WEIGHT_CYCLE = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
N_SHARDS = 8
TOKEN_LIMIT = 512
VOCABULARY = "byte_bpe_50k.json"
URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def plan_source_mix(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-document statistics and a mix plan that weights sources by ``WEIGHT_CYCLE``."""
    doc_stats = mixing.measure_documents(documents)
    ranked_sources = number_rows(
        doc_stats.select("source").distinct(), ["source"], "place"
    )
    weight_index = f"int((place - 1) % {len(WEIGHT_CYCLE)})"
    weights = ranked_sources.selectExpr(
        "source", f"array({literals(WEIGHT_CYCLE)})[{weight_index}] AS weight"
    )
    return doc_stats, mixing.plan_mix(doc_stats, weights, [MIX_BUDGET], MAX_EPOCHS)


def fit_quality_model(
    spark: SparkSession, folder: str, documents: DataFrame
) -> tuple[dict[str, float], DataFrame, float]:
    """Train on the folder's labels and return the feature weights, document strengths and best threshold."""
    labels = training_labels(read_table(spark, folder, "labels"), "quality")
    weights = quality.fit_ranker(documents, quality.preferences_from_labels(labels))
    strengths = quality.rate_documents(documents, weights)
    quantiles = quality.strength_quantiles(strengths, labels)
    return weights, strengths, quantiles.at(quantiles.best_share())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document for a mix of 150% of the corpus, at most two epochs per source."""
    doc_stats, plan = plan_source_mix(read_table(spark, folder, "documents"))
    return mixing.count_copies(doc_stats, plan, MIX_BUDGET).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule; unmatched pages are allowed."""
    rules = spark.sql(
        f"VALUES {', '.join(f'({literals(rule)})' for rule in URL_RULES)} AS rules(rule, verdict)"
    )
    return apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"), rules
    ).drop("url")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches and cluster at cosine similarity 0.9, and whether deduplication keeps it."""
    return link_embeddings(read_table(spark, folder, "embeddings"), threshold=0.9)


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.85 on four-word shingles."""
    return find_similar_groups(
        read_table(spark, folder, "documents"),
        JaccardConfig(n_words=4, min_similarity=0.85),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, excluding the held-out third of the labels from training."""
    _, strengths, threshold = fit_quality_model(
        spark, folder, read_table(spark, folder, "documents")
    )
    return quality.score_documents(strengths, threshold).selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def token_lengths(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, using the vocabulary in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    vocabulary_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    with_sizes = read_table(spark, folder, "documents").selectExpr(
        "doc_id", "text", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )
    return count_tokens(with_sizes, vocabulary_path).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and tag toxic spans, excluding the held-out third of the labels from training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = training_labels(read_table(spark, folder, "labels"), "toxic")
    tagged = tag_toxicity(
        documents, fit_tagger(spans_from_labels(documents, labels)), threshold=0.7
    )
    return tagged.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted", "spans"
    )


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents, in id order, to eight shards of roughly equal byte size.

    A null text has no bytes, so its size is 1 and its checksum 0.
    """
    records = read_table(spark, folder, "documents").selectExpr(
        "doc_id", f"{RECORD_BYTES} AS size", "coalesce(crc32(text), 0) AS text_crc32"
    )
    sharded = assign_shards(
        settle(records), N_SHARDS, size="size", order=["doc_id", "text_crc32"]
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "byte_offset",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    return flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
