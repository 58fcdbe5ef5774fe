"""Releases are atomic, and incremental writes produce the same data as full rewrites."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.building import create_df, collect_sorted_rows, users
from votemart import Mart
from votemart.session import get_checkpoint_dir
from votemart.sources.parquet import Layout

DDL = "year int, id bigint, amount bigint"


def get_input_files(mart, table_name):
    return set(mart.read(table_name).inputFiles())


def test_read_falls_back_to_input_until_table_is_published(spark, make_input, mart_dir):
    mart = Mart(spark, make_input(users=users(1, 2)), mart_dir)
    with mart.release() as release:
        release.write("users", mart.read("users").filter("id = 2"))
        assert collect_sorted_rows(release.read("users"), "id") == [(2,)]
        assert collect_sorted_rows(mart.read("users"), "id") == [(1,), (2,)]
    assert collect_sorted_rows(
        Mart(spark, mart.input_dir, mart_dir).read("users"), "id"
    ) == [(2,)]
    with pytest.raises(LookupError):
        mart.read("nothing_of_the_kind")


def test_failed_write_aborts_release(spark, mart_dir):
    mart = Mart(spark, "", mart_dir)
    with mart.release() as release:
        release.write("first", spark.range(1))
    with pytest.raises(
        PySparkException, match="made to fail"
    ), mart.release() as release:
        release.write("first", spark.range(5))
        release.write(
            "second",
            spark.range(1).select(raise_error("made to fail").cast("int").alias("id")),
        )
    reader = Mart(spark, "", mart_dir)
    assert (reader.names(), collect_sorted_rows(reader.read("first"))) == (
        ["first"],
        [(0,)],
    )


def test_concurrent_writer_fails_instead_of_overwriting(spark, mart_dir):
    first_writer = Mart(spark, "", mart_dir)
    second_writer = Mart(spark, "", mart_dir)
    with first_writer.release() as release:
        release.write("table", spark.range(1))
    with pytest.raises(FileExistsError), second_writer.release() as release:
        release.write("table", spark.range(2))
    assert Mart(spark, "", mart_dir).read("table").count() == 1


def test_reader_is_pinned_to_latest_release_when_opened(spark, mart_dir):
    mart, readers = Mart(spark, "", mart_dir), []
    for row_count in range(1, 7):
        with mart.release() as release:
            release.write("table", spark.range(0, row_count, 1, 1))
        readers.append(Mart(spark, "", mart_dir))
    assert [
        (reader.release_no, reader.read("table").count()) for reader in readers
    ] == [(n, n) for n in range(1, 7)]


def test_new_mart_defaults_to_checkpoint_subdirectory(spark):
    assert Path(Mart(spark, "").folder).parent == Path(get_checkpoint_dir(spark))


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


@pytest.mark.parametrize(
    "partition_by", [{}, {"year": "year"}, {"same_year": "year + 0"}]
)
def test_mixed_writes_match_in_memory_model(spark, mart_dir, partition_by):
    rng = random.Random(4)
    model = {(year, row_id): 0 for year in (0, 1, 2, 3) for row_id in range(8)}

    def to_df(rows):
        return create_df(spark, DDL, [(*key, amount) for key, amount in rows.items()])

    mart = Mart(spark, "", mart_dir)
    with mart.release() as release:
        release.write("table", to_df(model), Layout(partition_by, ["id"]))
    initial_files = get_input_files(mart, "table")

    for step, action in enumerate(
        ["update", "delete", "append", "update", "replace", "delete", "append"], start=1
    ):
        rows = {(rng.randint(1, 4), rng.randint(0, 9)): step for _ in range(12)}
        with mart.release() as release:
            if action == "append":
                rows = {key: amount for key, amount in rows.items() if key not in model}
                release.append("table", to_df(rows))
            elif action == "replace" and partition_by:
                rows = {key: amount for key, amount in rows.items() if key[0] == 2}
                model = {key: amount for key, amount in model.items() if key[0] != 2}
                release.replace_partitions("table", [2], to_df(rows))
            else:
                keys_df = to_df(rows).drop("amount")
                model = {
                    key: amount for key, amount in model.items() if key not in rows
                }
                upserts_df = to_df(rows := {} if action == "delete" else rows)
                release.update(
                    "table",
                    keys_df,
                    lambda df: df.join(keys_df, keys_df.columns, "left_anti").union(
                        upserts_df
                    ),
                )
        model |= rows
        assert collect_sorted_rows(
            Mart(spark, "", mart_dir).read("table")
        ) == collect_sorted_rows(to_df(model)), action

    assert initial_files & get_input_files(mart, "table") == {
        path for path in initial_files if "year=0" in path
    }


def test_empty_partitioned_table_preserves_columns(spark, mart_dir):
    mart = Mart(spark, "", mart_dir)
    with mart.release() as release:
        release.write("table", create_df(spark, DDL, []), Layout({"year": "year"}))
    assert (mart.read("table").columns, mart.read("table").count()) == (
        ["year", "id", "amount"],
        0,
    )
