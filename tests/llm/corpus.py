"""Test helpers for building small synthetic corpora and collecting results."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)

# Names that collide with the operators' output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "_cut _draw _fields _found _key _place _quota _row _runs _salt _scan a.b component_id failures "
    "key n_hit n_tokens n_words node repeats row runs SIZE slot spans strength target"
).split()

# Null, empty and whitespace-only texts, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "twice the same\x00 row 😀"),
    (9004, "twice the same\x00 row 😀"),
    (9005, "one id"),
    (9005, "two texts here"),
    (None, "no id at all"),
    (None, None),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Create a DataFrame of up to three partitions from (doc_id, text[, source]) tuples."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA)).coalesce(
        3
    )
    return (
        df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
        if clashing
        else df
    )


def write_corpus(
    corpus_dir: Path,
    docs: list[dict],
    labels: Sequence[dict] = (),
    benchmark: Sequence[dict] = (),
) -> str:
    """Write the documents, labels and benchmark tables as Parquet and return their directory."""
    extra_fields = [
        pa.field(name, pa.string()) for name in CONFLICTING_COLUMNS if name in docs[0]
    ]
    tables = {
        "documents": (docs, [*DOCUMENT_SCHEMA, *extra_fields]),
        "labels": (labels, [("doc_id", pa.int64()), ("quality", pa.int32())]),
        "benchmark": (benchmark, [("item_id", pa.int64()), ("text", pa.string())]),
    }
    for name, (rows, fields) in tables.items():
        table = pa.Table.from_pylist(list(rows), pa.schema(fields))
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def assert_only_outputs_changed(result: list[dict], *output_columns: str) -> None:
    """Assert that rows have exactly the input and output columns and intact passthrough values."""
    passthrough_columns = {
        name for name in CONFLICTING_COLUMNS if name.lower() not in output_columns
    }
    for row in result:
        assert row.keys() == {
            *DOCUMENT_SCHEMA.names,
            *passthrough_columns,
            *output_columns,
        }
        assert {row[name] for name in passthrough_columns} == {"mine"}


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def run_sql(corpus_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        return pa.table(connection.sql(query))


def load_texts(corpus_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in run_sql(corpus_dir, "FROM documents").to_pylist()
    }
