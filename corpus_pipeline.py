"""Build balanced training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Run it as ``python corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rosterpost.llm import stages
from rosterpost.llm.sharding import write_shards
from rosterpost.session import create_session

STAGES = [
    ("quality", stages.keep_good_quality),
    ("near_duplicates", stages.keep_one_per_group),
    ("decontamination", stages.keep_uncontaminated),
    ("mixing", stages.mix_sources),
    ("sharding", stages.cut_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages and return the documents selected for training, each with its shard and slot."""
    return stages.run_stages(spark, tables_dir, STAGES)


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn a corpus into training shards.")
    parser.add_argument(
        "tables", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(create_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
