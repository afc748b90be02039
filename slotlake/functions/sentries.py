"""Sentry attributes derived from the client name and implementation."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, split_part, when

from slotlake.columns import FEED, SENTRY

# The warehouse operator's name, which is also the name prefix of its own sentries.
HOME_OPERATOR = "homeops"

# Maps the name prefix of a contributed sentry to its contributor classification.
CONTRIBUTOR_PREFIXES = {"pub-": "individual", "corp-": "corporate"}

# Maps instrumented builds that listen on the gossip network to their underlying consensus
# clients, in match priority order.
GOSSIP_BUILDS = {"tysm": "prysm", "dimhouse": "lighthouse", "temu": "teku"}


def identity(operator: str = HOME_OPERATOR) -> dict[str, Column]:
    """Parse ``username``, ``node_id`` and ``classification`` from the sentry name.

    Contributed sentries are named ``prefix/user/node``. All others are attributed to ``operator``.
    """
    name = col(SENTRY)
    contributor_type = coalesce(
        *(
            when(name.startswith(prefix), kind)
            for prefix, kind in CONTRIBUTOR_PREFIXES.items()
        )
    )
    is_contributed = contributor_type.isNotNull()

    def get_name_part(position: int) -> Column:
        return split_part(name, lit("/"), lit(position))

    return {
        "username": when(is_contributed, get_name_part(2)).otherwise(operator),
        "node_id": when(is_contributed, get_name_part(3)).otherwise(get_name_part(-1)),
        "classification": coalesce(
            contributor_type,
            when(name.startswith(operator), "internal").otherwise("unclassified"),
        ),
    }


def consensus_client() -> dict[str, Column]:
    """Return the consensus version and implementation, filled in for gossip feeds.

    Gossip feeds report neither, so the implementation is inferred and the version is left empty.
    """
    is_gossip = col(FEED).startswith("libp2p_")
    build = col("meta_client_implementation")
    matches = [
        when(has_subsequence(build, key), name) for key, name in GOSSIP_BUILDS.items()
    ]
    overrides = {
        "meta_consensus_version": lit(""),
        "meta_consensus_implementation": coalesce(*matches, lit("")),
    }
    return {
        name: when(is_gossip, value).otherwise(col(name))
        for name, value in overrides.items()
    }


def has_subsequence(text: Column, subsequence: str) -> Column:
    """Check whether the characters occur in order, allowing gaps. The regex never backtracks."""
    return text.rlike("^" + "".join(f"[^{char}]*+{char}" for char in subsequence))
