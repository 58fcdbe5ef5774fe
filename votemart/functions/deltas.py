"""Deltas applied to the three vote counters when a vote is inserted or deleted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from votemart.schemas import VOTE_VALUES

INSERT = "INSERT"
DELETE = "DELETE"
UPDATE = "UPDATE"

# Maps each counter to its signed delta column in the feeds.
COUNTER_TO_DELTA = {
    "positive_votes": "d_pos",
    "negative_votes": "d_neg",
    "total_votes": "d_tot",
}


def op_sign(op: Column) -> Column:
    """Return 1 for an insert, -1 for a delete and null otherwise."""
    return when(op == INSERT, 1).when(op == DELETE, -1)


def counter_deltas(vote_value: Column, sign: Column) -> dict[str, Column]:
    """Return each counter's delta for inserting (``sign`` 1) or deleting (``sign`` -1) a vote."""
    return {
        "positive_votes": sign * (vote_value == 1).cast("int"),
        "negative_votes": sign * (vote_value == -1).cast("int"),
        "total_votes": sign,
    }


def delta_columns(op: Column, vote_value: Column) -> dict[str, Column]:
    """Return the ``d_pos``, ``d_neg`` and ``d_tot`` columns for a change event."""
    return {
        COUNTER_TO_DELTA[counter]: delta
        for counter, delta in counter_deltas(vote_value, op_sign(op)).items()
    }


def is_vote_value(value: Column) -> Column:
    """Return true for 1 or -1, and false for anything else, including null."""
    return value.isNotNull() & value.isin(*VOTE_VALUES)


def is_vote_op(op: Column) -> Column:
    """Return true for exactly INSERT or DELETE, and false for anything else, including null."""
    return op.isNotNull() & op.isin(INSERT, DELETE)
