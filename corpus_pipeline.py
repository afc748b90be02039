"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a Spark session, the output of the previous stage, and the source table
directory. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from slotlake.llm.decontamination import drop_contaminated
from slotlake.llm.frames import read_table
from slotlake.llm.jaccard_join import drop_near_duplicates
from slotlake.llm.mixing import cyclic_weights, mix_sources
from slotlake.llm.quality_rules import drop_rejected
from slotlake.llm.queries import MAX_EPOCHS, SHARDS, SOURCE_WEIGHTS, corpus_insults
from slotlake.llm.sharding import assign_shards
from slotlake.session import materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the current quality policy; null and empty texts fail as too short."""
    return drop_rejected(docs, insults=corpus_insults(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's lowest id and texts without words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap; texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS), MAX_EPOCHS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``; copies of a document get adjacent slots."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table; empty input produces no rows.

    Each stage's output is materialized as Parquet in the shared directory, so losing an
    executor requires recomputing at most part of one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
