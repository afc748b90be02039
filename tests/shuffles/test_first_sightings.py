import pytest

from slotlake.columns import SENTRY_COLUMNS, VOTER
from slotlake.models.propagation import int_attestation_first_seen


def test_vote_shuffles_exclude_block_root_and_sentry_columns(
    spark, messy_dir, written, shuffled
):
    int_attestation_first_seen(spark, messy_dir)
    vote_shuffles = [columns for columns in shuffled(*written) if VOTER in columns]
    assert len(vote_shuffles) == 2
    assert not set.union(*vote_shuffles) & {"block_root", *SENTRY_COLUMNS}
