import json
import random

from tests.building import create_df, collect_sorted_rows, make_small_gallery
from tests.checking import read_mart_contents, stored
from votemart import Mart
from votemart.defaults import RUN_TIME
from votemart.operators import constraints
from votemart.operators import imports as operators
from votemart.plans import imports
from votemart.plans.quality import validate_foreign_keys
from votemart.schemas import STORED_TABLES

SIGNUPS_SCHEMA = "line_no bigint, name string, email string"
REQUESTS_SCHEMA = "line_no bigint, id bigint, name string, parent_id bigint"


def reference_accepted_lines(lines):
    used_keys, accepted = set(), []
    for line_no, *values in sorted(lines):
        unique_keys = {key for key in enumerate(values) if key[1] is not None}
        if not unique_keys & used_keys:
            used_keys |= unique_keys
            accepted.append((line_no,))
    return accepted


def test_resolves_chained_unique_conflicts_in_line_order(spark):
    rng = random.Random(5)
    lines = [(line, f"n{line // 2}", f"e{(line + 1) // 2}") for line in range(2_000)]
    for line in range(2_000, 2_600):
        lines.append(
            (
                line,
                f"n{rng.randrange(1_200)}",
                rng.choice(["none", None, f"e{line - 2_000}"]),
            )
        )
    lines += [
        (line, f"m{line // 10}-{line // 2}", f"f{line // 10}-{(line + 1) // 2}")
        for line in range(3_000, 4_000)
    ]
    lines += [(-1, None, None)]
    rng.shuffle(lines)
    df = create_df(spark, SIGNUPS_SCHEMA, lines)
    assert collect_sorted_rows(
        operators.resolve_unique_conflicts(df, df.limit(0), ["name", "email"])
    ) == reference_accepted_lines(lines)


def get_accepted_lines_and_replay_sizes(spark, monkeypatch, requests):
    """Return the accepted line numbers and the number of lines processed by each replay."""
    original_replay = operators._replay_groups
    replay_sizes = []

    def replay_spy(lines_df):
        outcomes_df = original_replay(lines_df)
        replay_sizes.append(outcomes_df.count())
        return outcomes_df

    monkeypatch.setattr(operators, "_replay_groups", replay_spy)
    df = create_df(spark, REQUESTS_SCHEMA, requests)
    accepted = collect_sorted_rows(
        operators.resolve_unique_conflicts(
            df, df.limit(0), ["id", "name"], parent="parent_id"
        )
    )
    return [line_no for (line_no,) in accepted], replay_sizes


def test_resolves_wide_deep_and_orphaned_trees_without_replay(large_spark, monkeypatch):
    parents = (
        {0: None, 1: 0}
        | dict.fromkeys(range(2, 300), 1)
        | {line: line - 1 for line in range(300, 312)}
    )
    parents |= (
        {400: 401}
        | dict.fromkeys(range(401, 410), 400)
        | dict.fromkeys(range(410, 700), 401)
    )
    requests = [(line, line, f"n{line}", parent) for line, parent in parents.items()]
    assert get_accepted_lines_and_replay_sizes(large_spark, monkeypatch, requests) == (
        list(range(312)),
        [],
    )


def test_resolves_subtrees_in_parallel_after_replaying_chained_conflicts(
    spark, monkeypatch
):
    monkeypatch.setattr(operators, "LINES_PER_REPLAY", 40)
    rng = random.Random(6)
    requests = [(line, line // 2, f"n{(line + 1) // 2}", None) for line in range(70)]
    for line in range(70, 600):
        name = f"m{line - (rng.random() < 0.1)}"
        requests.append(
            (line, rng.choice([line, line, line - 1, None]), name, rng.randrange(85))
        )
    used_ids, used_names, expected = set(), set(), []
    for line, requested_id, name, parent in requests:
        if (
            requested_id not in used_ids - {None}
            and name not in used_names
            and parent in {None, requested_id, *used_ids}
        ):
            used_ids.add(requested_id)
            used_names.add(name)
            expected.append(line)
    accepted, replay_sizes = get_accepted_lines_and_replay_sizes(
        spark, monkeypatch, requests
    )
    assert accepted == expected and 0 < sum(replay_sizes) < 150


def test_user_import_is_idempotent_per_batch(spark, make_input, mart_dir):
    # Synthetic accounts.
    signups = [
        (1, None, "ann", "user7@example.com", None),
        (2, None, "ann", "ann@example.com", "DEFAULT"),
        (3, 50, "Ann", "ann@example.com ", None),
        (4, 60, None, "nobody@example.com", None),
    ]
    input_dir = make_input(**make_small_gallery(), user_signups=signups)
    outcomes = [
        (1, "duplicate", None, None),
        (2, "accepted", 61, RUN_TIME),
        (3, "accepted", 50, None),
    ]
    for _ in range(2):
        assert collect_sorted_rows(imports.user_import(spark, input_dir, mart_dir)) == [
            *outcomes,
            (4, "missing_value", None, None),
        ]
        assert stored(spark, mart_dir, "users", "id") == list(zip([7, 8, 9, 50, 61]))
        rejected = stored(spark, mart_dir, "rejected_user_signups", "line_no", "reason")
        assert rejected == [(1, "duplicate"), (4, "missing_value")]

    next_batch_dir = make_input(
        user_signups=[
            (1, None, "ann", "other@example.com"),
            (2, None, "bo", "bo@example.com"),
        ]
    )
    assert collect_sorted_rows(
        imports.user_import(spark, next_batch_dir, mart_dir), "line_no", "user_id"
    ) == [(1, None), (2, 62)]


def test_image_import_writes_images_tags_and_links_atomically(
    spark, make_input, mart_dir
):
    uploads = [
        {"line_no": 1, "user_id": 404, "url": "a.jpg", "tag_names": ["never"]},
        {
            "line_no": 2,
            "user_id": 7,
            "url": "a.jpg",
            "tag_names": ["Wild", "wild", "wild", None, "x" * 51],
        },
        {
            "line_no": 3,
            "user_id": 7,
            "url": "a.jpg",
            "category_id": 3,
            "tag_names": ["", "Wild"],
        },
    ]
    input_dir = make_input(**make_small_gallery(), image_uploads=uploads)
    result = collect_sorted_rows(
        imports.image_import(spark, input_dir, mart_dir),
        "line_no",
        "image_id",
        "tag_count",
    )
    assert result == [(1, None, None), (2, 31, 2), (3, 32, 2)]

    mart = Mart(spark, input_dir, mart_dir)
    assert mart.release_no == 1
    assert collect_sorted_rows(mart.read("tags").filter("id > 3"), "id", "name") == [
        (4, "Wild"),
        (5, ""),
    ]
    assert collect_sorted_rows(mart.read("image_tags").filter("image_id > 30")) == [
        (31, 1),
        (31, 4),
        (32, 4),
        (32, 5),
    ]
    assert collect_sorted_rows(
        mart.read("rejected_tag_names"), "element_no", "reason"
    ) == [(4, "missing_value"), (5, "too_long")]
    assert collect_sorted_rows(constraints.violations(mart.read, STORED_TABLES)) == []

    before = read_mart_contents(spark, mart_dir)
    imports.image_import(spark, input_dir, mart_dir)
    assert read_mart_contents(spark, mart_dir) == before


def test_tag_upsert_is_idempotent(spark, make_input, mart_dir):
    input_dir = make_input(
        **make_small_gallery(),
        image_uploads=[{"line_no": 1, "tag_names": ["b", "a", "wild", None]}],
    )
    assert collect_sorted_rows(
        imports.tag_names_upsert(spark, input_dir, mart_dir),
        "tag_id",
        "tag_name",
        "is_new",
    ) == [
        (1, "wild", False),
        (4, "b", True),
        (5, "a", True),
    ]
    before = read_mart_contents(spark, mart_dir)
    assert (
        collect_sorted_rows(
            imports.tag_names_upsert(spark, input_dir, mart_dir), "is_new"
        )
        == [(False,)] * 3
    )
    assert read_mart_contents(spark, mart_dir) == before


def test_orphan_rows_are_written_with_violated_foreign_key(spark, make_input, mart_dir):
    input_dir = make_input(
        **{**make_small_gallery(), "image_tags": [(10, 1), (10, 404)]}
    )
    assert validate_foreign_keys(spark, input_dir, mart_dir).count() == 12
    ((foreign_key, missing_id, record),) = stored(spark, mart_dir, "orphan_rows")
    assert (foreign_key, missing_id, json.loads(record)) == (
        "image_tags.tag_id",
        404,
        {"image_id": 10, "tag_id": 404},
    )


def test_category_import_requires_earlier_parent_and_updates_closure(
    spark, make_input, mart_dir
):
    outcome_by_request = {
        (1, 20, "owls", 21): ("unknown_parent", None, None, None),
        (2, 21, "raptors", 3): ("accepted", 21, 4, 1),
        (3, None, "owls", 21): ("accepted", 24, 5, 1),
        (4, 22, "owls", 404): ("duplicate", None, None, None),
        (5, None, "barn owls", 22): ("unknown_parent", None, None, None),
        (6, 20, "", 20): ("accepted", 20, 1, None),
        (7, 23, None, None): ("missing_value", None, None, None),
    }
    input_dir = make_input(
        **make_small_gallery(), category_requests=list(outcome_by_request)
    )
    for _ in range(2):
        assert [
            row[1:]
            for row in collect_sorted_rows(
                imports.category_import(spark, input_dir, mart_dir)
            )
        ] == list(outcome_by_request.values())
        assert stored(spark, mart_dir, "categories", "id") == list(
            zip([1, 2, 3, 4, 20, 21, 24])
        )
    assert (24, 1) in stored(
        spark, mart_dir, "category_closure", "category_id", "ancestor_id"
    )
    assert stored(spark, mart_dir, "category_cycles", "category_id") == [(20,)]
