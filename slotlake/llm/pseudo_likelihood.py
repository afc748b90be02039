"""Score documents by masked pseudo-likelihood under a model trained on the same corpus.

Each word is masked in turn and predicted from its left and right context. A document's score is
the sum of those log-probabilities. Both the vocabulary and the network are fitted on all documents:
each task trains a replica on its partition, and Spark averages the replicas' parameters.

Words are split on ASCII whitespace. The most frequent words each get a token. Any other word maps
to the token of its word class (``outline``), a hash of its first and last bytes, and its score also
includes its log relative frequency within that class. These frequencies are kept in a Spark table.
Only words that appear in no other text fall back to a byte-level spelling model. Otherwise a text
or its exact duplicates would supply the counts for its own words, and gibberish would score well.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from slotlake.llm.frames import (
    unique_column_name,
    scratch_tables,
    text_bytes,
    use_small_arrow_batches,
)
from slotlake.llm.window_network import Adagrad, NetworkConfig, WindowNetwork
from slotlake.llm.words import Words, find_sorted, mix_bits, iter_text_batches
from slotlake.session import materialize

_TOKENS_PER_WORD_CLASS = 4
_SCORING_ROWS = 16_384
_PARAMETERS_PER_ROW = 512
_COUNT_SCHEMA = "key bigint, outline int, count bigint, lowest bigint, highest bigint"
_UPDATE_SCHEMA = "part int, examples bigint, change binary"
_TERM_SCHEMA = "key bigint, outline int, log_probability double, n_tokens bigint, users array<bigint>"

# Sentinel ``outline`` value that marks byte count rows among the word count rows.
_BYTES_SENTINEL = -1

# Sentinel ``outline`` value that marks a text's total network score among the rare word rows.
_TEXT_SENTINEL = -2


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each epoch reads every document and masks ``mask_rate`` of its words."""

    epochs: int = 1
    averagings_per_epoch: int = 3
    mask_rate: float = 1.0
    batch_size: int = 4096
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Network parameters and corpus statistics.

    ``common_words`` holds the sorted fingerprints of the words that have their own token.
    ``rare_words`` holds every other word's ``key``, ``outline`` (word class), ``log_share`` of the
    class total in ``outline_counts``, and ``only_text``: the fingerprint of the only text that
    contains it, or null if several do. The table is kept in the shared directory until Spark exits.
    """

    shape: NetworkConfig
    common_words: np.ndarray
    rare_words: DataFrame
    outline_counts: np.ndarray
    byte_log_probabilities: np.ndarray
    parameters: np.ndarray

    def network(self) -> WindowNetwork:
        return WindowNetwork(self.shape, self.parameters)

    def for_tasks(self) -> "LanguageModel":
        """Return a copy without ``parameters`` (broadcast) or ``rare_words`` (joined)."""
        return replace(self, parameters=None, rare_words=None)


def train_language_model(
    docs: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a model on all texts, ignoring null and empty ones. With no words, it is uniform.

    The same seed, rows and partitioning give the same model, up to floating-point rounding.
    """
    spark = docs.sparkSession
    texts = docs.select(text_bytes().alias("text"))
    use_small_arrow_batches(spark)
    model = _count_words(texts, config, training.seed)
    shard = pmod(
        xxhash64(lit(training.seed), "text"), lit(training.averagings_per_epoch)
    )
    for round_index in range(training.epochs * training.averagings_per_epoch):
        start = spark.sparkContext.broadcast(model.parameters)
        train = partial(
            _train_partition, model.for_tasks(), start, training, round_index
        )
        sums = (
            texts.filter(shard == round_index % training.averagings_per_epoch)
            .mapInArrow(train, _UPDATE_SCHEMA)
            .repartition("part")
            .mapInArrow(_sum_updates, _UPDATE_SCHEMA)
            .collect()
        )
        start.destroy()
        if sums:
            mean_deltas = [
                np.frombuffer(delta, np.float32) / n for _, n, delta in sorted(sums)
            ]
            model = replace(
                model, parameters=model.parameters + np.concatenate(mean_deltas)
            )
    return model


def with_pseudo_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` (a sum of natural logs) and ``pseudo_perplexity``.

    Every word is scored, without truncation. Null or empty text has no tokens, a log-likelihood of
    0 and a null perplexity. A perplexity that overflows a double is infinite. Row order is
    preserved and scores are joined on a text fingerprint, so null or duplicate ids and empty input
    are supported.
    """
    key_col, order_col, score_col = (
        unique_column_name(docs, name) for name in ("key", "place", "score")
    )
    scores = materialize(_score_texts(docs, model)).toDF(key_col, score_col)
    n_tokens = col(score_col)["n_tokens"]
    log_likelihood = col(score_col)["log_likelihood"]
    outputs = {
        "n_tokens": n_tokens,
        "log_likelihood": log_likelihood,
        "pseudo_perplexity": exp(-try_divide(log_likelihood, n_tokens)),
    }
    keyed_docs = docs.withColumns(
        {key_col: _text_key(), order_col: monotonically_increasing_id()}
    )
    scored_docs = keyed_docs.join(scores, key_col, "left").orderBy(order_col)
    return scored_docs.withColumns(outputs).drop(key_col, order_col, score_col)


def _text_key() -> Column:
    return xxhash64(text_bytes()).alias("text_key")


def _score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the ``text_key`` and ``score`` of each distinct text."""
    use_small_arrow_batches(docs.sparkSession)
    parameters = docs.sparkSession.sparkContext.broadcast(model.parameters)
    terms = docs.select(text_bytes().alias("text"), _text_key()).mapInArrow(
        partial(_compute_score_terms, model.for_tasks(), parameters), _TERM_SCHEMA
    )
    log_share = when(~col("only_text").eqNullSafe(col("text_key")), col("log_share"))
    # Divide by the number of duplicates: each emits all its terms, exactly one with ``n_tokens``.
    total = F.sum(coalesce(log_share, "log_probability")) / F.count("n_tokens")
    score = struct(F.max("n_tokens").alias("n_tokens"), total.alias("log_likelihood"))
    return (
        terms.join(model.rare_words, ["key", "outline"], "left")
        .withColumn("text_key", explode("users"))
        .groupBy("text_key")
        .agg(score.alias("score"))
    )


class _Tokens:
    """A tokenized batch of texts. Word classes take the lowest ids, followed by common words."""

    def __init__(self, model: LanguageModel, texts: list[bytes]):
        config, self.words = model.shape, Words(texts)
        vocab_index = find_sorted(model.common_words, self.words.windows(1))
        self.rare = np.flatnonzero(vocab_index < 0)
        self.ids = (vocab_index + config.tokens // _TOKENS_PER_WORD_CLASS).astype(
            np.int32
        )
        self.ids[self.rare] = _word_classes(self.words, self.rare, config)
        self._places = np.arange(len(self.ids)) + config.reach * (
            self.words.text_index + 1
        )
        self._padded = np.full(
            len(self.ids) + config.reach * (len(texts) + 1), config.tokens
        )
        self._padded[self._places] = self.ids
        self._sides = np.array(
            [offset for offset in range(-config.reach, config.reach + 1) if offset]
        )

    def examples(self, masked: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the context and target token ids for the masked positions."""
        return self._padded[self._places[masked, None] + self._sides], self.ids[masked]


def _word_classes(
    words: Words, indices: np.ndarray, config: NetworkConfig
) -> np.ndarray:
    data = np.frombuffer(words.data, np.uint8)
    starts = words.starts[indices]
    ends = words.ends[indices]
    class_keys = data[starts].astype(np.uint64) << np.uint64(8) | data[ends - 1]
    return (
        mix_bits(class_keys) % np.uint64(config.tokens // _TOKENS_PER_WORD_CLASS)
    ).astype(np.int32)


def _partial_counts(
    config: NetworkConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch word counts, with the min and max key of the texts containing each word."""
    names = ["key", "outline", "count", "lowest", "highest"]
    aggregations = [("count", "sum"), ("lowest", "min"), ("highest", "max")]
    for batch in batches:
        text_keys = batch["text_key"].to_numpy()
        tables = []
        histogram = np.zeros(256, np.int64)
        for offset, texts in iter_text_batches(batch["text"]):
            words = Words(texts)
            order = np.argsort(words.windows(1))
            keys, counts = np.unique(words.windows(1), return_counts=True)
            starts = np.cumsum(counts) - counts
            postings = text_keys[offset + words.text_index[order]]
            classes = _word_classes(words, order[starts], config)
            bounds = np.minimum.reduceat(postings, starts), np.maximum.reduceat(
                postings, starts
            )
            tables.append(
                pa.table([keys.view(np.int64), classes, counts, *bounds], names)
            )
            byte_counts = np.bincount(
                np.frombuffer(words.data, np.uint8), minlength=256
            )
            byte_counts[ord(" ")] = len(words)
            histogram += byte_counts
        byte_columns = (
            np.arange(256),
            np.full(256, _BYTES_SENTINEL, np.int32),
            histogram,
        )
        tables.append(pa.table([*byte_columns, *np.zeros((2, 256), np.int64)], names))
        groups = pa.concat_tables(tables).group_by(names[:2], use_threads=False)
        yield from groups.aggregate(aggregations).rename_columns(names).to_batches()


def _count_words(texts: DataFrame, config: NetworkConfig, seed: int) -> LanguageModel:
    """Build an untrained model from the corpus's word, word class and byte frequencies."""
    n_classes = config.tokens // _TOKENS_PER_WORD_CLASS
    partials = texts.select("text", _text_key()).mapInArrow(
        partial(_partial_counts, config), _COUNT_SCHEMA
    )
    only_text = when(F.min("lowest") == F.max("highest"), F.min("lowest")).alias(
        "only_text"
    )
    with scratch_tables(texts.sparkSession) as store:
        totals = store(
            partials.groupBy("key", "outline").agg(F.sum("count").alias("n"), only_text)
        )
        words = totals.filter(col("outline") != _BYTES_SENTINEL)
        common_words = sorted(
            words.orderBy(desc("n"), "key").take(config.tokens - n_classes),
            key=_unsigned_key,
        )
        byte_rows = (
            totals.filter(col("outline") == _BYTES_SENTINEL)
            .select("key", "n")
            .collect()
        )
        counts = np.zeros(config.tokens)
        for word_class, n in words.groupBy("outline").sum("n").collect():
            counts[word_class] = n
        for token, word in enumerate(common_words, n_classes):
            counts[token] = word.n
            counts[word.outline] -= word.n
        rare_words = materialize(_rare_words(words, common_words, counts[:n_classes]))

    byte_counts = np.ones(256)
    for byte, n in byte_rows:
        byte_counts[byte] += n
    return LanguageModel(
        config,
        np.array([_unsigned_key(word) for word in common_words], np.uint64),
        rare_words,
        counts[:n_classes],
        np.log(byte_counts / byte_counts.sum()),
        WindowNetwork.from_counts(config, counts, seed).parameters,
    )


def _rare_words(
    words: DataFrame, common_words: list, class_counts: np.ndarray
) -> DataFrame:
    """Return each word ranked below the common words, with its log share of its class's count."""
    n, key = col("n"), col("key")
    if common_words:
        cutoff = max(common_words, key=lambda word: (-word.n, word.key))
        words = words.filter((n < cutoff.n) | ((n == cutoff.n) & (key > cutoff.key)))
    share = n / lit(class_counts)[col("outline")]
    return words.select("key", "outline", log(share).alias("log_share"), "only_text")


def _unsigned_key(word) -> int:
    return word.key % 2**64


def _train_partition(
    model: LanguageModel,
    start: Broadcast,
    training: TrainingConfig,
    round_index: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield the parameter delta, weighted by the number of examples."""
    rng = np.random.default_rng(
        [training.seed, round_index, TaskContext.get().partitionId()]
    )
    optimizer = Adagrad(WindowNetwork(model.shape, start.value), training.learning_rate)
    n_examples = 0
    for batch in batches:
        for _, texts in iter_text_batches(batch["text"]):
            tokens = _Tokens(model, texts)
            n_masked = int(np.ceil(training.mask_rate * len(tokens.ids)))
            masked = rng.choice(len(tokens.ids), n_masked, replace=False)
            for offset in range(0, n_masked, training.batch_size):
                optimizer.step(
                    *tokens.examples(masked[offset : offset + training.batch_size])
                )
            n_examples += n_masked
    if n_examples:
        delta = (optimizer.network.parameters - start.value) * np.float32(n_examples)
        parts = np.split(
            delta, range(_PARAMETERS_PER_ROW, len(delta), _PARAMETERS_PER_ROW)
        )
        yield _update_batch(
            {part: (n_examples, values) for part, values in enumerate(parts)}
        )


def _sum_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum updates incrementally, so a task holds at most one copy of the parameters."""
    sums: dict[int, tuple] = defaultdict(lambda: (0, np.float64(0)))
    for batch in batches:
        for part, n_examples, delta in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            count, total = sums[part]
            sums[part] = count + n_examples, total + np.frombuffer(
                delta, np.float32
            ).astype(float)
    yield _update_batch(sums)


def _update_batch(parts: dict[int, tuple[int, np.ndarray]]) -> pa.RecordBatch:
    deltas = [delta.astype(np.float32).tobytes() for _, delta in parts.values()]
    return pa.record_batch(
        {
            "part": pa.array(list(parts), pa.int32()),
            "examples": pa.array(
                [n_examples for n_examples, _ in parts.values()], pa.int64()
            ),
            "change": pa.array(deltas, pa.binary()),
        }
    )


def _compute_score_terms(
    model: LanguageModel, parameters: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the additive score terms: one per text and one per rare word.

    Each rare word is emitted once per batch. Its ``log_probability`` is the fallback used when no
    other text contains it, and ``users`` is its posting list, with one text key per occurrence.
    """
    network = WindowNetwork(model.shape, parameters.value)
    for batch in batches:
        text_keys = batch["text_key"].to_numpy()
        text_scores = []
        occurrences = []
        for offset, texts in iter_text_batches(batch["text"]):
            tokens = _Tokens(model, texts)
            words, rare = tokens.words, tokens.rare
            text_scores.append(
                (_context_log_probabilities(network, tokens), words.counts)
            )
            postings = text_keys[offset + words.text_index[rare]]
            occurrences.append(
                (
                    words.windows(1)[rare],
                    tokens.ids[rare],
                    _rare_word_log_probabilities(model, tokens),
                    postings,
                )
            )
        totals, n_tokens = map(np.concatenate, zip(*text_scores))
        sentinels = np.full(len(batch), _TEXT_SENTINEL, np.int32)
        yield _term_batch(
            text_keys, sentinels, totals, n_tokens, text_keys, np.arange(len(batch))
        )

        keys, classes, fallback_scores, postings = map(
            np.concatenate, zip(*occurrences)
        )
        if len(keys):
            order = np.argsort(keys)
            starts = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
            columns = (
                column[order[starts]]
                for column in (keys.view(np.int64), classes, fallback_scores)
            )
            yield _term_batch(
                *columns, pa.nulls(len(starts), pa.int64()), postings[order], starts
            )


def _term_batch(
    keys, classes, log_probabilities, n_tokens, postings, starts
) -> pa.RecordBatch:
    posting_lists = pa.ListArray.from_arrays(
        np.append(starts, len(postings)).astype(np.int32), postings
    )
    return pa.record_batch(
        [keys, classes, log_probabilities, n_tokens, posting_lists],
        ["key", "outline", "log_probability", "n_tokens", "users"],
    )


def _context_log_probabilities(network: WindowNetwork, tokens: _Tokens) -> np.ndarray:
    """Return each text's sum of token log-probabilities, conditioned on their context."""
    words = tokens.words
    scores = np.zeros(len(tokens.ids))
    for offset in range(0, len(scores), _SCORING_ROWS):
        rows = slice(offset, offset + _SCORING_ROWS)
        scores[rows] = network.log_probabilities(*tokens.examples(rows))
    return np.bincount(words.text_index, scores, len(words.counts)).astype(float)


def _rare_word_log_probabilities(model: LanguageModel, tokens: _Tokens) -> np.ndarray:
    """Return each rare word's log-probability within its class, assuming no other text contains it.

    All such words share one pseudocount per class, so none is more likely than a word seen once.
    """
    words, rare = tokens.words, tokens.rare
    # Each word's score includes its trailing space as an end-of-word marker.
    prefix_sums = np.cumsum(
        model.byte_log_probabilities[np.frombuffer(words.data, np.uint8)]
    )
    spelling_scores = (
        prefix_sums[words.ends[rare]] - prefix_sums[words.starts[rare] - 1]
    )
    return spelling_scores - np.log1p(model.outline_counts)[tokens.ids[rare]]
