"""Test the network's numerical correctness and the trained model's scores on held-out text."""

import math
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from slotlake.llm import pseudo_likelihood
from slotlake.llm.pseudo_likelihood import (
    TrainingConfig,
    train_language_model,
    with_pseudo_likelihood,
)
from slotlake.llm.queries import pseudo_likelihood_scores
from slotlake.llm.window_network import NetworkConfig, WindowNetwork
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_only_outputs_changed,
    documents,
    collect_records,
    run_sql,
    split_words,
)

SMALL_SHAPE = NetworkConfig(blocks=4, block_size=8, reach=1, embedding=8, hidden=16)


def make_random_network(rng: np.random.Generator) -> WindowNetwork:
    return WindowNetwork(
        SMALL_SHAPE, rng.normal(0, 0.5, WindowNetwork(SMALL_SHAPE).parameters.shape)
    )


@pytest.mark.parametrize("scale", [1, 1000])
def test_token_probabilities_sum_to_one(scale):
    network = WindowNetwork(
        SMALL_SHAPE, scale * make_random_network(np.random.default_rng(8)).parameters
    )
    log_probs = network.log_probabilities(
        np.tile([3, SMALL_SHAPE.tokens], (32, 1)), np.arange(32)[::-1]
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(9)
    network = make_random_network(rng)
    examples = rng.integers(0, 33, (50, 2)), rng.integers(0, 32, 50)
    gradient = WindowNetwork(SMALL_SHAPE, np.zeros_like(network.parameters))
    before = network.log_probabilities(*examples, gradient).sum()
    for _ in range(5):
        perturbation = rng.normal(0, 1e-7, network.parameters.shape)
        after = (
            WindowNetwork(SMALL_SHAPE, network.parameters + perturbation)
            .log_probabilities(*examples)
            .sum()
        )
        assert after - before == pytest.approx(
            gradient.parameters @ perturbation, rel=1e-3
        )


def test_predicts_held_out_words_from_bidirectional_context(spark):
    rng = random.Random(10)

    def generate_pairs(count: int, matched: bool = True) -> str:
        numbers = [rng.randrange(8) for _ in range(count)]
        return " ".join(
            f"open{n} close{n if matched else rng.randrange(8)}" for n in numbers
        )

    corpus = documents(
        spark,
        [(n, generate_pairs(100)) for n in range(60)] + EDGE_CASE_ROWS,
        clashing=True,
    )
    training_config = TrainingConfig(
        averagings_per_epoch=2, mask_rate=1.0, batch_size=32, learning_rate=0.3
    )
    model = train_language_model(corpus, SMALL_SHAPE, training_config)
    texts = [
        generate_pairs(50),
        generate_pairs(50, matched=False),
        "qzx jjkv " * 50,
        generate_pairs(60_000),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = collect_records(
        with_pseudo_likelihood(documents(spark, rows, clashing=True), model)
    )

    assert len(result) == len(rows)
    assert_only_outputs_changed(
        result, "n_tokens", "log_likelihood", "pseudo_perplexity"
    )
    matched_ppl, mismatched_ppl, gibberish_ppl, long_ppl = (
        row["pseudo_perplexity"] for row in result[:4]
    )
    # With one-sided context, every other word has eight candidates, giving a perplexity of sqrt(8).
    assert (
        max(matched_ppl, long_ppl) < 1.5 < math.sqrt(8) < mismatched_ppl < gibberish_ppl
    )
    for row in result:
        assert row["n_tokens"] == len(split_words(row["text"]))
        assert (row["log_likelihood"] < 0) == (row["pseudo_perplexity"] is not None)
        assert (row["log_likelihood"] == 0) == (row["n_tokens"] == 0)


def test_scores_out_of_vocabulary_words_by_frequency(spark):
    # The words are synthetic. The rare ones differ only in the order of their inner letters.
    common_words = [f"common{n}" for n in range(24)]
    rare_counts = {"sabct": 62, "sacbt": 7, "sbact": 1}
    corpus = common_words * 100 + [
        word for word, n in rare_counts.items() for _ in range(n)
    ]
    docs = documents(spark, [(n, " ".join(corpus[n::5])) for n in range(5)])
    model = train_language_model(docs, SMALL_SHAPE, TrainingConfig(epochs=0))
    texts = [
        *rare_counts,
        "common0",
        "sabct common1 sabct sbact",
        "sacbt " * 100_000,
        "scbat",
    ]
    rows = [(None, text) for text in texts] * 2
    result = collect_records(with_pseudo_likelihood(documents(spark, rows), model))

    assert [row["text"] for row in result] == texts * 2
    *seen_scores, unseen_score = (row["log_likelihood"] for row in result[: len(texts)])
    # An untrained network is a unigram model, so each word is scored by its relative frequency.
    unigram_log_probs = {
        word: math.log(corpus.count(word) / len(corpus)) for word in set(corpus)
    }
    expected = [sum(map(unigram_log_probs.get, text.split())) for text in texts[:-1]]
    assert seen_scores == pytest.approx(expected, rel=1e-3)
    assert unseen_score < unigram_log_probs["sbact"]


def test_text_and_its_duplicates_do_not_inflate_own_word_scores(spark):
    # The words are synthetic. Both rare words occur twice, but only one in two distinct texts.
    common_text = " ".join([f"common{n}" for n in range(24)] * 10)
    docs = documents(
        spark, enumerate(["sabct", "sabct common0", "sacbt", "sacbt", common_text])
    )
    model = train_language_model(docs, SMALL_SHAPE, TrainingConfig(epochs=0))
    result = collect_records(with_pseudo_likelihood(docs, model))
    shared_score, _, original_score, duplicate_score, _ = (
        row["log_likelihood"] for row in result
    )
    assert (
        original_score
        == duplicate_score
        < math.log(1 / 245)
        < shared_score
        == pytest.approx(math.log(2 / 245), rel=1e-2)
    )


@pytest.mark.parametrize("size", [10, 3000])
def test_model_stores_each_corpus_word_once(spark, size):
    corpus = documents(spark, [(n, f"w{n}") for n in range(size)])
    model = train_language_model(corpus, SMALL_SHAPE, TrainingConfig(epochs=0))
    assert len(model.common_words) + model.rare_words.count() == size


def test_every_position_is_a_training_target_by_default(spark, monkeypatch):
    text = " ".join(f"w{n}" for n in range(20))
    model = train_language_model(
        documents(spark, [(1, text)]), SMALL_SHAPE, TrainingConfig(epochs=0)
    )
    targets = []
    task_context = SimpleNamespace(partitionId=lambda: 0)
    monkeypatch.setattr(pseudo_likelihood.TaskContext, "get", lambda: task_context)
    monkeypatch.setattr(
        pseudo_likelihood.Adagrad, "step", lambda *args: targets.extend(args[-1])
    )
    batch = pa.record_batch({"text": [text.encode()]})
    broadcast_params = SimpleNamespace(value=model.parameters)
    list(
        pseudo_likelihood._train_partition(
            model, broadcast_params, TrainingConfig(), 0, [batch]
        )
    )
    assert len(targets) == len(set(targets)) == 20


def test_empty_corpus_produces_uniform_model(spark):
    model = train_language_model(documents(spark, []), SMALL_SHAPE)
    (row,) = collect_records(
        with_pseudo_likelihood(documents(spark, [(1, "ab")]), model)
    )
    assert row["log_likelihood"] == pytest.approx(
        -math.log(SMALL_SHAPE.tokens) - 3 * math.log(256)
    )
    assert with_pseudo_likelihood(documents(spark, []), model).isEmpty()


def test_symbol_heavy_text_has_higher_perplexity_than_prose(spark, sample_dir):
    texts = run_sql(sample_dir, "FROM documents ORDER BY doc_id")["text"].to_pylist()
    scores = collect_records(
        pseudo_likelihood_scores(spark, sample_dir).orderBy("doc_id")
    )
    perplexity = np.array([row["pseudo_perplexity"] for row in scores])
    is_symbol_heavy = np.array([text.count("$$$") > 5 for text in texts])
    assert perplexity[is_symbol_heavy].min() > np.quantile(
        perplexity[~is_symbol_heavy], 0.9
    )
