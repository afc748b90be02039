import pytest

from slotlake.columns import VOTER
from slotlake.models import correctness, votes
from slotlake.models.model import refresh


@pytest.mark.parametrize(
    "model",
    [
        votes.LIVE_VOTE,
        votes.FINALIZED_VOTE,
        correctness.LIVE_VOTE_COUNT,
        correctness.FINALIZED_DUTY_RESULT,
    ],
)
def test_validators_are_shuffled_only_as_arrays(
    spark, messy_dir, written, shuffled, model
):
    assert not refresh(model, spark, messy_dir).isEmpty()
    shuffled_cols = set.union(*shuffled(*written))
    assert "validators" in shuffled_cols and VOTER not in shuffled_cols
