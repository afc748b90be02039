"""Bounded sampling of labelled documents for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

MAX_TRAINING_ROWS = 20_000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int, seed: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the 0/1 ``label_col`` for ids sampled by a seeded hash.

    Null labels, conflicting labels and labels with no matching document are ignored.
    """
    is_binary = col(label_col).isin(0, 1)
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & is_binary)
        .groupBy("doc_id")
        .agg(avg(label_col).alias(label_col))
        .filter(is_binary)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(seed), "doc_id"))
        .limit(max_ids)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
