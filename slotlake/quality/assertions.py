"""Data quality assertions: single-row SQL queries and their expected values.

The status distinguishes data that has not arrived *yet* from an assertion that can never pass:

* ``passed``: the value, cast to a string, matches the expected value.
* ``pending``: the value differs, the result is empty or a table is missing. More data may fix it.
* ``failed``: multiple rows, a missing column or any other error. The assertion is invalid.
"""

import json
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get_json_object, to_json

from slotlake.session import run_in_parallel, create_literal_df
from slotlake.sources import schemas
from slotlake.sources.reader import Sources

log = logging.getLogger(__name__)

PASSED = "passed"
PENDING = "pending"
FAILED = "failed"
RESULT_FIELDS = dict.fromkeys(
    ("name", "column", "expected", "actual", "status"), "string"
)


@dataclass(frozen=True, eq=False)
class Assertion:
    """A single-row SQL check. ``expected`` maps column names to their expected string values.

    Timestamps use the format ``2025-01-01T00:00:07Z``.
    """

    name: str
    sql: str
    expected: Mapping[str, str]


def _expect_n(name: str, sql: str, value: str = "0") -> Assertion:
    return Assertion(name, sql, {"n": value})


# Three feed checks, followed by one deliberate example of each failure mode to show that an
# invalid assertion is never reported as passed.
FEED_ASSERTIONS = (
    _expect_n(
        "negative_delays",
        "SELECT count(*) AS n FROM attestation_sightings WHERE propagation_slot_start_diff < 0",
    ),
    _expect_n(
        "empty_roots", "SELECT count(*) AS n FROM block_sightings WHERE block_root = ''"
    ),
    _expect_n(
        "least_inclusion",
        "SELECT min(block_slot - slot) AS n FROM included_attestations",
        "1",
    ),
    _expect_n(
        "rows_per_feed", "SELECT count(*) AS n FROM block_sightings GROUP BY feed"
    ),
    _expect_n("no_row", "SELECT slot AS n FROM block_sightings WHERE false"),
    _expect_n("no_table", "SELECT count(*) AS n FROM table_that_is_not_built_yet"),
    _expect_n("wrong_column", "SELECT count(*) AS total FROM block_sightings"),
    _expect_n("bad_query", "SELECT count(* AS n FROM block_sightings"),
)


def load_assertions(file: Path) -> list[Assertion]:
    """Read a list of objects with ``name``, ``sql`` and ``expected``. YAML files need PyYAML."""
    text = file.read_text(encoding="utf-8")
    if file.suffix in (".yaml", ".yml"):
        import yaml

        entries = yaml.load(text, yaml.BaseLoader)
    else:
        entries = json.loads(text, parse_int=str, parse_float=str)
    return [Assertion(**entry) for entry in entries]


def run_assertions(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    assertions: Iterable[Assertion],
) -> DataFrame:
    """Return one result per assertion and expected column. A failure does not stop the rest."""
    with _temporary_ctes(spark, tables) as with_clause:
        results = run_in_parallel(
            spark,
            lambda assertion: _evaluate_assertion(spark, with_clause, assertion),
            assertions,
        )
    return create_literal_df(
        spark, [row for rows in results for row in rows], RESULT_FIELDS
    )


def run_feed_assertions(
    spark: SparkSession,
    source_dir: str,
    assertions: Iterable[Assertion] = FEED_ASSERTIONS,
) -> DataFrame:
    """Run assertions against the sightings and on-chain votes and return their results."""
    source_tables = (
        schemas.ATTESTATION_SIGHTINGS,
        schemas.BLOCK_SIGHTINGS,
        schemas.INCLUDED_ATTESTATIONS,
    )
    sources = Sources(spark, source_dir).open(*source_tables)
    tables = {table.name: sources.table(table) for table in source_tables}
    return run_assertions(spark, tables, assertions).drop("column")


def _evaluate_assertion(
    spark: SparkSession, with_clause: str, assertion: Assertion
) -> list[tuple]:
    def build_results(status: str) -> list[tuple]:
        return [
            (assertion.name, c, value, None, status)
            for c, value in assertion.expected.items()
        ]

    try:
        result_df = spark.sql(
            f"{with_clause} SELECT * FROM (\n{assertion.sql.strip().rstrip(';')}\n)"
        )
        string_cols = [
            _cast_to_string(name, dtype)
            for name, dtype in result_df.dtypes
            if name in assertion.expected
        ]
        # Fetching two rows is enough to detect a multi-row result.
        rows = result_df.select(*string_cols).take(2)
    except (PySparkException, Py4JJavaError) as error:
        is_table_missing = isinstance(error, AnalysisException) and (
            error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND"
        )
        log.warning(
            "assertion %s did not run: %s",
            assertion.name,
            str(error).strip().split("\n")[0],
        )
        return build_results(PENDING if is_table_missing else FAILED)
    if len(rows) != 1:
        return build_results(FAILED if rows else PENDING)

    actual = rows[0].asDict() if string_cols else {}

    def get_status(column: str, value: str) -> str:
        if column not in actual:
            return FAILED
        return PASSED if actual[column] == value else PENDING

    return [
        (assertion.name, column, value, actual.get(column), get_status(column, value))
        for column, value in assertion.expected.items()
    ]


def _cast_to_string(name: str, dtype: str) -> Column:
    value = col(f"`{name}`")
    if dtype == "timestamp":
        as_json = to_json(
            array(value),
            {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssX"},
        )
        return get_json_object(as_json, "$[0]").alias(name)
    return value.cast("string").alias(name)


@contextmanager
def _temporary_ctes(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Iterator[str]:
    """Yield a ``WITH`` clause that exposes the tables as CTEs without replacing existing views."""
    views = {name: f"assertion_input_{uuid.uuid4().hex}" for name in tables}
    for name, view in views.items():
        tables[name].createTempView(view)
    ctes = [f"`{name}` AS (SELECT * FROM {view})" for name, view in views.items()]
    try:
        yield f"WITH {', '.join(ctes)}" if ctes else ""
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
