"""Word list used by the ``abusive`` quality rule.

The built-in list is English. It can be extended to other languages using labelled documents.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, xxhash64

from slotlake.llm.frames import map_text_batches, scratch_tables, with_struct_fields
from slotlake.llm.labels import MAX_TRAINING_ROWS, labelled_sample
from slotlake.llm.words import SPLIT_PUNCTUATION_LOWER, Words

# Common English insults and derogatory terms.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "degenerate",
    "dimwit",
    "disgusting",
    "dumb",
    "dumbass",
    "freak",
    "garbage",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "lowlife",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "scumbag",
    "slut",
    "stupid",
    "trash",
    "ugly",
    "useless",
    "vermin",
    "whore",
    "worthless",
)

MAX_LEARNED_WORDS = 10_000
MAX_WORD_BYTES = 64

# A learned word must occur in enough toxic texts, at a much higher rate than in clean texts,
# and be rare in clean texts.
MIN_TOXIC_TEXTS = 5
MIN_RATE_RATIO = 20
MAX_CLEAN_RATE = 1 / 2000

_SHINGLE_WORDS, _SKETCH_SIZE = 5, 16


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_words: int = MAX_LEARNED_WORDS,
    seed: int = 0,
) -> tuple[str, ...]:
    """Return ``INSULTS`` plus up to ``max_words`` words indicative of toxic documents, sorted.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0), and should include clean examples for every
    language that has toxic ones. At most ``max_rows`` ids are sampled; null, unmatched and
    conflicting labels are ignored. Exact and near duplicates of a toxic text count once. Null text
    is treated as empty. No words are learned unless both classes are present.
    """
    sample_df = labelled_sample(docs, labels, "toxic", max_rows, seed)
    features_col = map_text_batches(
        _extract_words_and_sketches, "words array<binary>, sketch array<bigint>"
    )
    with scratch_tables(docs.sparkSession) as checkpoint:
        keyed_df = sample_df.select("toxic", "text", xxhash64("text").alias("key"))
        features = checkpoint(with_struct_fields(keyed_df, features_col).drop("text"))
        toxic_df = checkpoint(_deduplicate_by_sketch(features.filter("toxic = 1")))
        clean_df = features.filter("toxic = 0")
        n_toxic = toxic_df.count()
        n_clean = clean_df.count()

        candidates = _document_frequencies(toxic_df, "in_toxic").filter(
            col("in_toxic") >= MIN_TOXIC_TEXTS
        )
        toxic_freq = col("in_toxic")
        clean_freq = coalesce("in_clean", lit(0))
        learned_rows = (
            candidates.join(_document_frequencies(clean_df, "in_clean"), "word", "left")
            .filter(clean_freq <= MAX_CLEAN_RATE * n_clean)
            # Add-one smoothing: absence from a small clean sample should not qualify a word.
            .filter(toxic_freq * n_clean >= (clean_freq + 1) * MIN_RATE_RATIO * n_toxic)
            .orderBy(toxic_freq.desc(), "word")
            .take(max_words)
        )
    return tuple(
        sorted({*INSULTS, *(row.word.decode(errors="replace") for row in learned_rows)})
    )


def _extract_words_and_sketches(texts: list[bytes]) -> dict[str, list]:
    """Return each text's distinct ``words`` and a bottom-k ``sketch`` of its shingle hashes."""
    words = Words(texts, SPLIT_PUNCTUATION_LOWER)
    hashes = words.windows(_SHINGLE_WORDS).view(np.int64)
    valid_mask = words.fits(_SHINGLE_WORDS)
    text_spans = map(slice, words.first, words.first[1:])
    vocabularies = (
        set(text.translate(SPLIT_PUNCTUATION_LOWER).split()) for text in texts
    )
    return {
        "words": [
            [word for word in vocab if len(word) <= MAX_WORD_BYTES]
            for vocab in vocabularies
        ],
        "sketch": [
            np.unique(hashes[span][valid_mask[span]])[:_SKETCH_SIZE]
            for span in text_spans
        ],
    }


def _deduplicate_by_sketch(df: DataFrame) -> DataFrame:
    """Keep the texts that have the minimum key for more than half of their sketch's shingles.

    Otherwise, near duplicates would inflate the document frequency of every rare word they share.
    """
    owned_counts = (
        df.select("key", explode("sketch").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("key").alias("key"))
        .groupBy("key")
        .agg(count("*").alias("own"))
    )
    distinct_df = df.dropDuplicates(["key"])
    return (
        distinct_df.join(owned_counts, "key")
        .filter("2 * own > size(sketch)")
        .select("words")
    )


def _document_frequencies(df: DataFrame, output_col: str) -> DataFrame:
    words = df.select(explode("words").alias("word"))
    return words.groupBy("word").agg(count("*").alias(output_col))
