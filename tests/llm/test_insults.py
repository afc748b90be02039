"""Test lexicon learning for the abuse rule. All texts and insults are synthetic."""

import random
import zlib

from slotlake.llm import quality_rules as rules
from slotlake.llm.frames import read_table
from slotlake.llm.insults import INSULTS, learn_insults
from slotlake.llm.queries import corpus_insults
from slotlake.session import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    run_sql,
    write_corpus,
)


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, {"doc_id": "bigint", "toxic": "int"})


def test_learns_only_words_in_many_unrelated_toxic_texts_and_no_clean_texts(spark):
    rng = random.Random(3)

    def make_text(*inserted_words: str) -> str:
        return " ".join(
            [
                *generate_words(rng, 30, 50),
                *inserted_words,
                *generate_words(rng, 30, 50),
            ]
        )

    original = [f"rare{n}" for n in range(200)]
    near_duplicates = [
        " ".join([*original[:pos], f"edit{pos}", *original[pos:]]) for pos in range(200)
    ]
    toxic = [make_text("Blörk!", "grumpf,", "harmless", "x" * 65) for _ in range(20)]
    toxic += (
        [make_text("blörk", "seldom") for _ in range(4)]
        + near_duplicates
        + [make_text("copied")] * 9
    )
    clean = [make_text() for _ in range(600)] + [make_text("harmless")]
    rows = list(enumerate(toxic + clean))
    labels = [(n, int(n < len(toxic))) for n, _ in rows]
    labels += [
        (9001, 1),
        (9002, 0),
        (9004, 1),
        (9005, 1),
        (9005, 0),
        (None, 1),
        (9003, None),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS, clashing=True)
    labels = make_labels_df(spark, labels)

    assert set(learn_insults(docs, labels)) == {*INSULTS, "blörk", "grumpf"}
    assert set(learn_insults(docs, labels, max_words=1)) == {*INSULTS, "blörk"}
    assert learn_insults(docs, labels.filter("toxic = 1")) == INSULTS


def test_falls_back_to_builtin_lexicon_without_documents_or_toxic_labels(
    spark, tmp_path
):
    assert (
        learn_insults(documents(spark, []), make_labels_df(spark, [(1, 1)])) == INSULTS
    )
    docs = documents(spark, EDGE_CASE_ROWS)
    assert corpus_insults(docs, str(tmp_path)) == INSULTS
    source_dir = write_corpus(
        tmp_path, [{"doc_id": 1}], labels=[{"doc_id": 1, "quality": 1}]
    )
    assert corpus_insults(docs, source_dir) == INSULTS


def test_flags_held_out_toxic_documents_that_pass_other_rules(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    docs = read_table(spark, source_dir, "documents")
    labels = {
        row["doc_id"]: row["toxic"]
        for row in run_sql(source_dir, "FROM labels").to_pylist()
    }
    held_out_ids = {doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 0}
    train_labels = make_labels_df(
        spark, [row for row in labels.items() if row[0] not in held_out_ids]
    )

    metrics = rules.build_quality_metrics(docs, learn_insults(docs, train_labels))
    failures = dict(metrics.select("doc_id", "failures").collect())
    flagged_ids = {
        doc_id
        for doc_id in held_out_ids
        if failures[doc_id] & rules.RULE_BITS["abusive"]
    }
    toxic_ids = {doc_id for doc_id in held_out_ids if labels[doc_id]}
    well_formed_ids = {
        doc_id for doc_id in toxic_ids if not failures[doc_id] & rules.FORM_POLICY.mask
    }
    assert flagged_ids <= toxic_ids
    assert len(flagged_ids & well_formed_ids) >= 0.9 * len(well_formed_ids) > 0
