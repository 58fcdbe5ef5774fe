"""Tests for the CLI and SQL views."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.building import collect_sorted_rows, make_small_gallery
from tests.checking import stored
from votemart import cli
from votemart.jobs import all_jobs
from votemart.plans.build import rebuild_all_metrics
from votemart.plans.views import run_sql


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in all_jobs())
    for name, job in all_jobs().items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_cli_runs_job(spark, make_input, mart_dir, tmp_path):
    path_args = [
        "--input",
        make_input(**make_small_gallery()),
        "--output",
        mart_dir,
        "--save",
        str(tmp_path / "result"),
    ]
    cli.main(["rebuild_all_metrics", *path_args, "--run-time", "2030-01-02 03:04"])
    assert (
        stored(spark, mart_dir, "image_metrics", "updated_at")
        == [(datetime(2030, 1, 2, 3, 4),)] * 2
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 6


def test_run_sql_registers_views_and_functions(spark, make_input, mart_dir):
    session = spark.newSession()
    input_dir = make_input(**make_small_gallery())
    rebuild_all_metrics(session, input_dir, mart_dir)
    scores_sql = """
        SELECT a.id, net_score(sum(d_pos), sum(d_neg), sum(d_tot)) AS score
        FROM votes v JOIN images i ON i.id = v.image_id,
            LATERAL ancestors_of(i.category_id) a, LATERAL vote_delta('INSERT', v.value)
        GROUP BY a.id"""
    scores = collect_sorted_rows(
        run_sql(session, input_dir, mart_dir, query=scores_sql)
    )
    assert scores == collect_sorted_rows(
        session.sql("SELECT category_id, score FROM category_metrics")
    )
    assert tuple(
        session.sql("SELECT net_score(63, 257, 320), net_score(0, 0, 0)").first()
    ) == (Decimal("-60.63"), None)
    assert collect_sorted_rows(
        session.sql("SELECT * FROM vote_delta('DELETE', -1)")
    ) == [(0, -1, -1)]
    for arguments, reason in (
        ("'INSERT', 0", "invalid_value"),
        ("'UPSERT', 1", "unsupported_op"),
    ):
        with pytest.raises(PySparkException, match=reason):
            session.sql(f"SELECT * FROM vote_delta({arguments})").collect()
        assert session.sql(f"SELECT * FROM try_vote_delta({arguments})").isEmpty()
    assert collect_sorted_rows(
        session.sql("SELECT * FROM try_vote_delta('INSERT', 1)")
    ) == [(1, 0, 1)]
    assert collect_sorted_rows(session.sql("SELECT * FROM ancestors_of(3)")) == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]
    assert all(
        session.sql(f"SELECT * FROM ancestors_of({category})").isEmpty()
        for category in ("NULL", 404)
    )
