"""Parsing of review helpfulness votes, formatted as `[helpful votes, total votes]`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_VOTE_PAIR = r"\A\[(\d{1,9}), (\d{1,9})\]\z"


def parse_votes(raw_votes: Column) -> Column:
    """Parse votes into an (`n_helpful`, `n_votes`) struct; null if malformed or inconsistent."""
    n_helpful, n_votes = (
        F.regexp_extract(raw_votes, _VOTE_PAIR, group).try_cast("int")
        for group in (1, 2)
    )
    votes = F.struct(n_helpful.alias("n_helpful"), n_votes.alias("n_votes"))
    return F.when(n_helpful <= n_votes, votes)
