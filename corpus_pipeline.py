"""Build training shards from raw documents: identify languages, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. Every stage except the last
preserves its input columns exactly, and an empty input produces an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from billfold.llm.decontamination import drop_contaminated
from billfold.llm.language import drop_unidentified, fit_language_model
from billfold.llm.mixing import mix_sources
from billfold.llm.near_duplicates import drop_near_duplicates
from billfold.llm.queries import MIX_CONFIG, SHARD_DIMENSIONS, SHARDS, read_table
from billfold.llm.sharding import shard_documents, write_shards
from billfold.session import build_session, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model on the documents' language labels and drop unidentified texts, including null or letterless ones."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's target share of words, preserving ids."""
    return mix_sources(docs, MIX_CONFIG, with_places=False)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the `size`, `shard` and `slot` columns."""
    return shard_documents(docs, SHARD_DIMENSIONS, shards=SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a folder of tables, and write its shards to a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="folder to create")
    args = parser.parse_args()
    write_shards(run(build_session(), args.tables), args.shards)


if __name__ == "__main__":
    main()
