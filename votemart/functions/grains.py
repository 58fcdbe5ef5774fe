"""Time grains of the periodic table.

A bucket belongs to one category and one calendar year. Its grain determines which other dimensions are populated;
the rest are null. ``bucket_id`` bit-packs the grain and those ten dimensions into one integer, so aggregations and
upserts use three key columns instead of thirteen, and rolling up to a coarser bucket means applying a bitmask.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, isnotnull, when

from votemart.functions.calendar import DAY_PERIODS, STRICT_WEEKS

# Allowed values for each dimension, in the column order of the periodic table.
DOMAINS = {
    "semester": range(1, 3),
    "quarter": range(1, 5),
    "trimester": range(1, 4),
    "month": range(1, 13),
    "week_of_year": range(1, 54),
    "week_of_month": range(1, 7),
    "day": range(1, 32),
    "day_of_week": range(1, 8),
    "day_period": DAY_PERIODS,
    "hour": range(24),
}
STRICT_DOMAINS = {
    **DOMAINS,
    "week_of_month": range(STRICT_WEEKS[0], STRICT_WEEKS[1] + 1),
}

DIMENSIONS = tuple(DOMAINS)
BUCKET_KEY = ("category_id", "year", *DIMENSIONS)

# The 19 grains. Some are cyclical: "day" aggregates the nth day across all twelve months, and "month+hour"
# aggregates one hour across all days of a month.
GRAINS = (
    "year",
    "semester",
    "quarter",
    "trimester",
    "month",
    "week_of_year",
    "month+week_of_month",
    "month+day",
    "day",
    "day_of_week",
    "month+day_of_week",
    "month+day_period",
    "month+day+day_period",
    "day_of_week+day_period",
    "month+day_of_week+day_period",
    "month+hour",
    "week_of_year+hour",
    "month+day+hour",
    "hour",
)

# Each bit field of a bucket id stores the 1-based ordinal of its value within its domain, or 0 for null.
_FIELDS = {"grain": GRAINS, **DOMAINS}
_BIT_WIDTHS = {name: len(values).bit_length() for name, values in _FIELDS.items()}
_BIT_OFFSETS = dict(zip(_BIT_WIDTHS, accumulate(_BIT_WIDTHS.values(), initial=0)))


def grain_dimensions(grain: str) -> list[str]:
    """Return the dimensions of a grain, excluding the year."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose one of {', '.join(GRAINS)}")
    return [] if grain == "year" else grain.split("+")


def infer_bucket_grain() -> Column:
    """Return the grain that exactly matches a row's non-null dimensions, or null if none does."""
    non_null_dims = concat_ws(
        "+", *(when(isnotnull(name), name) for name in DIMENSIONS)
    )
    return when(non_null_dims == "", "year").when(
        non_null_dims.isin(*GRAINS), non_null_dims
    )


def _sql_array(values: Sequence) -> str:
    return f"array({', '.join(map(repr, values))})"


def _field_mask(name: str) -> int:
    return (2 ** _BIT_WIDTHS[name] - 1) << _BIT_OFFSETS[name]


def bucket_id(fields: Sequence[str] = tuple(_FIELDS)) -> Column:
    """Pack the ``grain`` and dimension columns into a bucket id. Values must be null or within their domains."""

    def encode_field(name: str) -> str:
        domain = _FIELDS[name]
        if isinstance(domain, range):
            return f"{name} + {1 - domain.start}"
        return f"array_position({_sql_array(domain)}, {name})"

    return expr(
        " | ".join(
            f"shiftleft(coalesce({encode_field(name)}, 0L), {_BIT_OFFSETS[name]})"
            for name in fields
        )
    )


def bucket_ids_for_hour(hour_id_expr: str) -> Column:
    """Return the ids of the 19 buckets containing an hour, given as the ``bucket_id`` of all ten dimensions."""
    masks = (sum(map(_field_mask, grain_dimensions(grain))) for grain in GRAINS)
    id_exprs = (
        f"({hour_id_expr} & {mask}L) | {ordinal}"
        for ordinal, mask in enumerate(masks, start=1)
    )
    return expr(f"array({', '.join(id_exprs)})")


def grain_no() -> Column:
    """Extract the grain's 1-based ordinal in ``GRAINS`` from the ``bucket_id`` column, or 0 if it has no grain."""
    return col("bucket_id").bitwiseAND(_field_mask("grain"))


def unpack_bucket_id() -> dict[str, Column]:
    """Unpack the ``bucket_id`` column into the grain and the ten dimensions."""

    def decode_field(name: str) -> str:
        domain = _FIELDS[name]
        ordinal = (
            f"int(shiftright(bucket_id & {_field_mask(name)}L, {_BIT_OFFSETS[name]}))"
        )
        if isinstance(domain, range):
            return f"nullif({ordinal}, 0) - {1 - domain.start}"
        return f"get({_sql_array(domain)}, {ordinal} - 1)"

    return {name: expr(decode_field(name)) for name in _FIELDS}


def is_out_of_domain(dimension: str, strict: bool = False) -> Column:
    """Return true if the dimension's value is outside its domain. Null is considered valid."""
    domain = (STRICT_DOMAINS if strict else DOMAINS)[dimension]
    value = col(dimension)
    in_domain = (
        value.between(domain[0], domain[-1])
        if isinstance(domain, range)
        else value.isin(*domain)
    )
    return value.isNotNull() & ~in_domain
