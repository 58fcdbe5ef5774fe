"""The category hierarchy: ancestors, roots and cycles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    reverse,
    sort_array,
    struct,
    try_divide,
    when,
)

from votemart.operators.frames import select_with_id_as, labelled
from votemart.operators.skew import broadcast_if_small, join_dimension
from votemart.session import materialize_with_count, materialize_with_metric

PATH_SEPARATOR = " > "

# Each pass appends this many known ancestor chains to every chain, so p passes cover 5^p levels.
_HOPS_PER_PASS = 4


def _extend(chains: DataFrame, lookup: DataFrame) -> DataFrame:
    """Extend each ancestor chain with the ``lookup`` chains that continue it, deduplicating ids on cycles."""
    joined = chains.toDF("category_id", "chain_0", "root_0", "next_0")
    for hop in range(1, _HOPS_PER_PASS + 1):
        join_key = f"next_{hop - 1}"
        joined = joined.join(
            lookup.toDF(join_key, f"chain_{hop}", f"root_{hop}", f"next_{hop}"),
            join_key,
            "left",
        )
    hops = range(_HOPS_PER_PASS + 1)
    chains_sql = ", ".join(f"coalesce(chain_{hop}, array())" for hop in hops)
    roots_sql = ", ".join(f"root_{hop}" for hop in hops)
    return joined.selectExpr(
        "category_id",
        f"array_distinct(concat({chains_sql})) AS chain",
        f"coalesce({roots_sql}) AS root_id",
        f"next_{_HOPS_PER_PASS} AS next_id",
    )


@dataclass(frozen=True)
class Hierarchy:
    """The closure table of the category hierarchy and its row count.

    ``closure`` pairs each ``category_id`` once with itself and with each ``ancestor_id``. ``depth`` is the number of
    levels between them, and ``is_root`` indicates that the ancestor has no parent.
    """

    closure: DataFrame
    size: int

    @classmethod
    def of(cls, categories: DataFrame) -> Hierarchy:
        """Build the closure for all categories. Traversal stops at a null or unknown parent, or before an id repeats."""
        chains = lookup = categories.selectExpr(
            "id AS category_id",
            "array(id) AS chain",
            "if(parent_id IS NULL, id, NULL) AS root_id",
            "parent_id",
        )
        progress = expr(
            "(count_if(NOT array_contains(chain, next_id)), coalesce(sum(size(chain)), 0))"
        )
        while True:
            chains, (incomplete_count, size) = materialize_with_metric(
                _extend(chains, lookup), progress
            )
            if not incomplete_count:
                break
            lookup = broadcast_if_small(chains, size)
        links = chains.selectExpr("*", "posexplode(chain) AS (depth, ancestor_id)")
        return cls(
            links.selectExpr(
                "category_id",
                "ancestor_id",
                "depth",
                "ancestor_id <=> root_id AS is_root",
            ),
            size,
        )

    def attach_ancestors(self, df: DataFrame) -> DataFrame:
        """Replicate each row per ``ancestor_id``, including its own category. Unknown categories are dropped."""
        return df.join(
            broadcast_if_small(self.closure.drop("is_root"), self.size), "category_id"
        )

    def fan_out(self, df: DataFrame) -> DataFrame:
        """Replicate each row under its own category and every ancestor. Pre-aggregate ``df`` by category."""
        other_columns = [column for column in df.columns if column != "category_id"]
        return self.attach_ancestors(df).select(
            col("ancestor_id").alias("category_id"), *other_columns
        )

    def attach_root(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add each category's ``root_id`` and its ``depth`` below that root to per-category totals.

        Rows whose category has no root are dropped, or get nulls in a left join.
        """
        return df.join(broadcast_if_small(self._roots(), self.size), "category_id", how)

    def rooted_images(self, images: DataFrame) -> DataFrame:
        """Return all images with their category's ``root_id``, which is null if it has no root."""
        roots = self._roots().drop("depth")
        return join_dimension(
            images,
            roots,
            "category_id",
            spread_by="id",
            how="left",
            dimension_rows=self.size,
        )

    def _roots(self) -> DataFrame:
        return self.closure.filter("is_root").selectExpr(
            "category_id", "ancestor_id AS root_id", "depth"
        )


def build_breadcrumbs(
    hierarchy: Hierarchy, categories: DataFrame, requested: DataFrame
) -> DataFrame:
    """Return the ancestor ids (nearest first), top-down name path and root of each known category in ``requested``."""
    links = hierarchy.closure.join(
        requested.select("category_id").distinct(), "category_id", "left_semi"
    )
    chains = (
        links.join(select_with_id_as(categories, "ancestor_id", "name"), "ancestor_id")
        .groupBy("category_id")
        .agg(
            sort_array(collect_list(struct("depth", "ancestor_id", "name"))).alias(
                "chain"
            ),
            F.max(when(col("is_root"), col("ancestor_id"))).alias("root_id"),
        )
    )
    path = array_join(reverse("chain.name"), PATH_SEPARATOR)
    return chains.select(
        "category_id",
        col("chain.ancestor_id").alias("ancestor_ids"),
        path.alias("path"),
        "root_id",
    )


def find_cycles(hierarchy: Hierarchy, categories: DataFrame) -> DataFrame:
    """Return each category in or below a cycle, with the cycle's smallest id, its length and the distance to it."""
    # A category is in a cycle if and only if it is an ancestor of its own parent.
    reversed_edges = select_with_id_as(
        categories, "ancestor_id", category_id="parent_id"
    )
    cycle_members = reversed_edges.join(
        hierarchy.closure, ["category_id", "ancestor_id"], "left_semi"
    ).select("ancestor_id")
    return (
        hierarchy.closure.join(cycle_members, "ancestor_id", "left_semi")
        .groupBy("category_id")
        .agg(
            F.min("ancestor_id").alias("cycle_id"),
            F.count("*").cast("int").alias("cycle_length"),
            F.min("depth").alias("steps_to_cycle"),
        )
    )


def diff_ancestor_links(before: Hierarchy, after: Hierarchy) -> DataFrame:
    """Return the ancestor links present in only one of the two hierarchies, labelled 'lost' or 'gained'."""
    combined = labelled("change", {"lost": before.closure, "gained": after.closure})
    links = combined.groupBy("category_id", "ancestor_id").agg(
        F.min("change").alias("change"), F.count("*").alias("sides")
    )
    return links.filter(col("sides") == 1).drop("sides")


def summarize_subtrees(
    hierarchy: Hierarchy, categories: DataFrame, images: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return each subtree's size, height, direct and total image and vote counts, and share of its parent's votes."""
    per_category = (
        select_with_id_as(images, "image_id", "category_id")
        .join(metrics, "image_id", "left")
        .groupBy("category_id")
        .agg(F.count("*").alias("images"), F.sum("total_votes").alias("votes"))
    )
    is_self = (col("depth") == 0).cast("int")
    subtrees = (
        hierarchy.closure.join(per_category, "category_id", "left")
        .fillna(0, ["images", "votes"])
        .groupBy(col("ancestor_id").alias("category_id"))
        .agg(
            F.count("*").alias("subtree_categories"),
            F.max("depth").alias("height"),
            F.sum(is_self * col("images")).alias("own_images"),
            F.sum(is_self * col("votes")).alias("own_votes"),
            F.sum("images").alias("subtree_images"),
            F.sum("votes").alias("subtree_votes"),
        )
    )
    subtrees, count = materialize_with_count(subtrees)
    parents = subtrees.select(
        col("category_id").alias("parent_id"),
        col("subtree_votes").alias("parent_votes"),
    )
    return (
        subtrees.join(
            select_with_id_as(categories, "category_id", "parent_id"), "category_id"
        )
        .join(broadcast_if_small(parents, count), "parent_id", "left")
        .select(
            *subtrees.columns,
            try_divide("subtree_votes", "parent_votes").alias("parent_share"),
        )
    )
