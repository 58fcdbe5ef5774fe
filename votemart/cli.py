"""Command-line interface: ``python -m votemart <job> --input <folder> --output <folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import get_args, get_type_hints

from votemart.jobs import Job, all_jobs
from votemart.session import build_session

_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add the common CLI options and one option for each of the job's keyword-only parameters."""
    parameters = inspect.signature(job).parameters
    hints = get_type_hints(job)
    parser.add_argument(
        "--input",
        dest="input_dir",
        required=True,
        metavar="FOLDER",
        help="where the input lies",
    )
    if "mart_dir" in parameters:
        parser.add_argument(
            "--output",
            dest="mart_dir",
            metavar="FOLDER",
            help="the mart to read and publish to",
        )
    for name, parameter in parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        option = f"--{name.replace('_', '-')}"
        arg_type = (get_args(hints[name]) or [hints[name]])[0]
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if arg_type is bool
            else {"type": _PARSERS.get(arg_type, arg_type)}
        )
        if parameter.default is parameter.empty:
            parser.add_argument(option, required=True, **kwargs)
        elif name == "run_time":
            now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
            parser.add_argument(
                option, default=now, help="default: now, in UTC", **kwargs
            )
        else:
            parser.add_argument(
                option, default=parameter.default, help="default: %(default)s", **kwargs
            )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new Parquet folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="otherwise print this many rows of it",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="votemart", description="Build, maintain and query a mart of image votes."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in all_jobs().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and save or show its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("votemart").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    elif num_rows:
        result_df.show(num_rows)
