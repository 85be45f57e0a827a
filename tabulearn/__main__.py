"""Command line: list the jobs, or run one on a data folder."""

import argparse
import ast
import inspect
import reprlib
from collections.abc import Mapping, Sequence
from typing import Any

from tabulearn.catalog import JOBS, Job
from tabulearn.session import create_session

PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs(jobs)
        return

    job, options = jobs[args.job], dict(args.options)
    unknown_options = options.keys() - _get_job_options(job).keys()
    if unknown_options:
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown_options))}")
    for name, default in _get_job_options(job).items():
        if default is inspect.Parameter.empty and name not in options:
            parser.error(f"{args.job} needs --set {name}=...")
    result_df = job(create_session(f"tabulearn {args.job}"), args.data_dir, **options)
    if args.output:
        result_df.write.partitionBy(*args.partition_by).parquet(args.output)
    else:
        result_df.show(PREVIEW_ROWS)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabulearn", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job with its options")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=jobs, metavar="job", help="a name from the list"
    )
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--output", help="a new folder for the result as Parquet; else a preview"
    )
    run_parser.add_argument("--partition-by", nargs="+", default=[], metavar="COLUMN")
    run_parser.add_argument(
        "--set",
        dest="options",
        action="append",
        default=[],
        type=_parse_option,
        metavar="NAME=VALUE",
        help="an option of the job; the value is a Python literal or plain text",
    )
    return parser


def _parse_option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _get_job_options(job: Job) -> dict[str, Any]:
    """Return a job's parameters and their defaults, excluding the session and data directory."""
    _, _, *options = inspect.signature(job).parameters.values()
    return {option.name: option.default for option in options}


def _list_jobs(jobs: Mapping[str, Job]) -> None:
    for name, job in jobs.items():
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        options = [
            key if value is inspect.Parameter.empty else f"{key}={reprlib.repr(value)}"
            for key, value in _get_job_options(job).items()
        ]
        if options:
            print(f"    options: {', '.join(options)}")


if __name__ == "__main__":
    main()
