"""Vote types."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of vote_type_id.
UP, DOWN, BOUNTY_START = 2, 3, 8
# The types that the reports select by default: down, offensive and spam.
SELECTED_VOTE_TYPES = (3, 4, 12)


def has_vote_type(vote_types: Sequence[int] = SELECTED_VOTE_TYPES) -> Column:
    """Return whether a vote has one of the given types."""
    return F.col("vote_type_id").isin(*vote_types)
