"""Read and parse the node inventory: one JSON document per network mapping nodes to validators."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    get,
    json_array_length,
    lit,
    map_from_arrays,
    map_keys,
    posexplode,
    regexp_replace,
    transform,
    transform_values,
    when,
)

from slotlake.columns import NETWORK
from slotlake.storage.files import Folder, escape_glob

log = logging.getLogger(__name__)

DOCUMENT_SCHEMA = """struct<
    nodes: map<string, struct<
        groups: array<string>,
        tags: array<string>,
        attributes: map<string, string>,
        source: string,
        validatorRanges: array<struct<start: bigint, end: bigint>>
    >>
>"""
UNKNOWN_OWNER = "unknown"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_inventory_files(folder: Folder) -> DataFrame:
    """Read a folder's ``<network>.json`` files as rows of the ``node_inventory`` table."""
    files_df = folder.spark.read.text(
        f"{escape_glob(folder.path)}/*.json", wholetext=True
    )
    network = regexp_replace("_metadata.file_name", r"\.json$", "")
    return files_df.select(network.alias(NETWORK), col("value").alias("document"))


def parse_inventory_nodes(inventory_df: DataFrame) -> DataFrame:
    """Return one row per node, with its ``node_position`` in the document and defaults applied.

    Attributes are sorted by key and their values are converted to strings: string values are
    unchanged and all others use their JSON representation.
    """
    nodes_df = inventory_df.select(
        NETWORK,
        posexplode(_parse_document()["nodes"]).alias("node_position", "name", "node"),
    )
    empty_array = array().cast("array<string>")
    filled_attrs = transform_values(
        "node.attributes", lambda _, v: coalesce(v, lit("null"))
    )
    keys = array_sort(array_distinct(map_keys("node.attributes")))
    attributes = map_from_arrays(keys, transform(keys, lambda key: filled_attrs[key]))
    return nodes_df.select(
        NETWORK,
        "node_position",
        "name",
        coalesce("node.groups", empty_array).alias("groups"),
        coalesce("node.tags", empty_array).alias("tags"),
        coalesce(attributes, create_map().cast("map<string,string>")).alias(
            "attributes"
        ),
        coalesce("node.source", lit(UNKNOWN_OWNER)).alias("source"),
        col("node.validatorRanges").alias("ranges"),
    )


def warn_of_invalid_documents(inventory_df: DataFrame) -> None:
    """Log a warning for each network whose document cannot be parsed and so yields no nodes."""
    for (network,) in (
        inventory_df.filter(_parse_document().isNull()).select(NETWORK).collect()
    ):
        log.warning(
            "the node inventory of %s is not valid JSON; going on without it", network
        )


def _parse_document() -> Column:
    """Parse the document into a struct, or null if it is not valid JSON.

    The document is wrapped in a single-element array because Spark otherwise ignores trailing text.
    """
    wrapped = concat(lit("["), "document", lit("]"))
    parsed = from_json(wrapped, f"array<{DOCUMENT_SCHEMA}>", _STRICT_JSON_OPTIONS)
    return when(json_array_length(wrapped) == 1, get(parsed, 0))
