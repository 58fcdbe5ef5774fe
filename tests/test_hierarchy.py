from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import create_df, collect_sorted_rows
from votemart.operators.hierarchy import Hierarchy, build_breadcrumbs, find_cycles
from votemart.schemas import CATEGORIES


def create_categories_df(spark, parents):
    return create_df(
        spark,
        CATEGORIES.ddl,
        [(category, f"c{category}", parent) for category, parent in parents.items()],
    )


def reference_closure(parents):
    rows = []
    for start in parents:
        path, current = [], start
        while current in parents and current not in path:
            rows.append((start, current, len(path), parents[current] is None))
            path.append(current)
            current = parents[current]
    return sorted(rows)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(-8, 20), st.none() | st.integers(-8, 22), min_size=15)
)
def test_closure_matches_reference_for_arbitrary_parents(spark, parents):
    hierarchy = Hierarchy.of(create_categories_df(spark, parents))
    assert collect_sorted_rows(hierarchy.closure) == reference_closure(parents)
    assert hierarchy.size == len(reference_closure(parents))


def test_long_chains_and_cycles_have_no_depth_limit(spark):
    chain = {0: None} | {category: category - 1 for category in range(1, 150)}
    cycle = {1000 + step: 1000 + (step + 1) % 130 for step in range(130)}
    parents = chain | cycle | {-1: 1050, -2: -1}
    categories_df = create_categories_df(spark, parents)
    hierarchy = Hierarchy.of(categories_df)
    assert collect_sorted_rows(hierarchy.closure) == reference_closure(parents)
    cycle_rows = [(category, 1000, 130, 0) for category in cycle]
    assert collect_sorted_rows(find_cycles(hierarchy, categories_df)) == [
        (-2, 1000, 130, 2),
        (-1, 1000, 130, 1),
        *cycle_rows,
    ]


def test_breadcrumbs_start_at_requested_category_and_skip_unknown_ids(spark):
    categories_df = create_categories_df(spark, {-1: None, -2: -1, -3: -2, 5: 5, 6: 99})
    requested_df = create_df(
        spark, "category_id bigint", zip([-3, -3, -1, 5, 6, 99, None])
    )
    assert collect_sorted_rows(
        build_breadcrumbs(Hierarchy.of(categories_df), categories_df, requested_df)
    ) == [
        (-3, [-3, -2, -1], "c-1 > c-2 > c-3", -1),
        (-1, [-1], "c-1", -1),
        (5, [5], "c5", None),
        (6, [6], "c6", None),
    ]


def test_no_categories(spark):
    hierarchy = Hierarchy.of(create_categories_df(spark, {}))
    assert (hierarchy.size, collect_sorted_rows(hierarchy.closure)) == (0, [])
