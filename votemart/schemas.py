"""Schemas and constraints for all input tables.

Parquet does not enforce unique keys, length limits or foreign keys, so they are declared here once and enforced by
the validation, import and delete operators.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum


class OnDelete(Enum):
    """The referential action applied to a child row when its parent row is deleted."""

    CASCADE = "cascade"
    SET_NULL = "set_null"


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the ``id`` column of the ``parent`` table."""

    column: str
    parent: str
    on_delete: OnDelete = OnDelete.CASCADE


@dataclass(frozen=True)
class Table:
    """A table's Spark schema and constraints. Lengths are measured in code points."""

    name: str
    ddl: str
    key: tuple[str, ...] = ("id",)
    also_unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    allowed_values: Mapping[str, tuple] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults_to_now: tuple[str, ...] = ()
    defaults_to_zero: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column_ddl.split() for column_ddl in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        return [self.key, *((column,) for column in self.also_unique)]

    def column_besides(self, column: str) -> str | None:
        """Return a key column that distinguishes rows with the same ``column`` value, or None if it is the full key."""
        return next(
            (key_column for key_column in self.key if key_column != column), None
        )


VOTE_KEY = ("image_id", "user_id")
VOTE_VALUES = (1, -1)

USERS = Table(
    "users",
    "id bigint, username string, email string, created_at timestamp_ntz",
    also_unique=("username", "email"),
    required=("id", "username", "email"),
    max_length={"username": 50, "email": 100},
    defaults_to_now=("created_at",),
)
CATEGORIES = Table(
    "categories",
    "id bigint, name string, parent_id bigint",
    also_unique=("name",),
    required=("id", "name"),
    max_length={"name": 100},
    foreign_keys=(ForeignKey("parent_id", "categories", OnDelete.SET_NULL),),
)
IMAGES = Table(
    "images",
    "id bigint, user_id bigint, category_id bigint, url string, title string, description string, "
    "uploaded_at timestamp_ntz",
    required=("id", "user_id", "url"),
    max_length={"title": 255},
    foreign_keys=(
        ForeignKey("user_id", "users"),
        ForeignKey("category_id", "categories", OnDelete.SET_NULL),
    ),
    defaults_to_now=("uploaded_at",),
)
VOTES = Table(
    "votes",
    "id bigint, image_id bigint, user_id bigint, value smallint, voted_at timestamp_ntz",
    key=VOTE_KEY,
    also_unique=("id",),
    required=("id", "image_id", "user_id", "value", "voted_at"),
    allowed_values={"value": VOTE_VALUES},
    foreign_keys=(ForeignKey("image_id", "images"), ForeignKey("user_id", "users")),
    defaults_to_now=("voted_at",),
)
TAGS = Table(
    "tags",
    "id bigint, name string, description string",
    also_unique=("name",),
    required=("id", "name"),
    max_length={"name": 50},
)
IMAGE_TAGS = Table(
    "image_tags",
    "image_id bigint, tag_id bigint",
    key=("image_id", "tag_id"),
    required=("image_id", "tag_id"),
    foreign_keys=(ForeignKey("image_id", "images"), ForeignKey("tag_id", "tags")),
)

# In dependency order: parent tables come before the tables that reference them.
STORED_TABLES = (USERS, CATEGORIES, IMAGES, VOTES, TAGS, IMAGE_TAGS)

VOTE_CHANGES = Table(
    "vote_changes",
    "seq bigint, op string, image_id bigint, user_id bigint, value smallint, voted_at timestamp_ntz, "
    "changed_at timestamp_ntz",
    key=("seq",),
    foreign_keys=VOTES.foreign_keys,
)
VOTE_COMMANDS = Table(
    "vote_commands",
    "seq bigint, op string, image_id bigint, user_id bigint, value smallint, voted_at timestamp_ntz, "
    "received_at timestamp_ntz",
    key=("seq",),
    foreign_keys=VOTES.foreign_keys,
)
PERIODIC_DELTAS = Table(
    "periodic_deltas",
    "seq bigint, category_id bigint, year int, semester smallint, quarter smallint, trimester smallint, "
    "month smallint, week_of_year smallint, week_of_month smallint, day smallint, day_of_week smallint, "
    "day_period string, hour smallint, d_pos int, d_neg int, d_tot int, event_at timestamp_ntz",
    key=("seq",),
    foreign_keys=(ForeignKey("category_id", "categories"),),
)
CATALOG_EDITS = Table(
    "catalog_edits",
    "seq bigint, kind string, user_id bigint, image_id bigint, category_id bigint, tag_id bigint, "
    "new_category_id bigint, edited_at timestamp_ntz",
    key=("seq",),
)
USER_SIGNUPS = Table(
    "user_signups",
    "line_no bigint, id bigint, username string, email string, created_at string",
    key=("line_no",),
    required=("username", "email"),
    max_length=USERS.max_length,
)
IMAGE_UPLOADS = Table(
    "image_uploads",
    "line_no bigint, id bigint, user_id bigint, category_id bigint, url string, title string, description string, "
    "uploaded_at string, tag_names array<string>",
    key=("line_no",),
    # Constraints on an array column apply to each of its elements.
    required=("user_id", "url", "tag_names"),
    max_length={**IMAGES.max_length, "tag_names": TAGS.max_length["name"]},
    foreign_keys=IMAGES.foreign_keys,
)
CATEGORY_REQUESTS = Table(
    "category_requests",
    "line_no bigint, id bigint, name string, parent_id bigint",
    key=("line_no",),
)

FEEDS = (
    VOTE_CHANGES,
    VOTE_COMMANDS,
    PERIODIC_DELTAS,
    CATALOG_EDITS,
    USER_SIGNUPS,
    IMAGE_UPLOADS,
    CATEGORY_REQUESTS,
)

INPUT_TABLES = {table.name: table for table in (*STORED_TABLES, *FEEDS)}

# The remaining tables are not part of the input directory. Users supply them from external sources.
IMAGE_CORRECTIONS = Table(
    "image_corrections",
    "seq bigint, image_id bigint, d_tot bigint, d_pos bigint, d_neg bigint",
    key=("seq",),
)

_MEASURES = ("total_votes", "positive_votes", "negative_votes", "score")


def _metric_table(
    name: str, key_ddl: str, parent: str, extra_required: tuple[str, ...]
) -> Table:
    key_columns = tuple(column_ddl.split()[0] for column_ddl in key_ddl.split(", "))
    return Table(
        name,
        f"{key_ddl}, total_votes bigint, positive_votes bigint, negative_votes bigint, score decimal(5,2), "
        "updated_at timestamp_ntz",
        key=key_columns,
        required=(key_columns[0], *extra_required),
        foreign_keys=(ForeignKey(key_columns[0], parent),),
        defaults_to_now=("updated_at",),
        defaults_to_zero=_MEASURES,
    )


METRIC_TABLES = {
    table.name: table
    for table in (
        _metric_table(
            "image_metrics", "image_id bigint", "images", (*_MEASURES, "updated_at")
        ),
        _metric_table("category_metrics", "category_id bigint", "categories", ()),
        _metric_table(
            "category_metrics_periodic",
            "category_id bigint, year int, semester int, quarter int, trimester int, month int, week_of_year int, "
            "week_of_month int, day int, day_of_week int, day_period string, hour int",
            "categories",
            ("year",),
        ),
    )
}
