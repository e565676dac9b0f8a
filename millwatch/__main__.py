"""CLI entry point: ``python -m millwatch JOB INPUT [options]``. A job's scalar parameters become its options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence

from pyspark.sql import functions as F

from millwatch.catalog import Job, jobs
from millwatch.session import get_session
from millwatch.sources.store import Table

_OPTION_TYPES = {"int": int, "float": float, "str": str, "str | None": str}


def build_arg_parser(
    available: Mapping[str, Job] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the plant data jobs."""
    parser = argparse.ArgumentParser(
        prog="millwatch", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (available or jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        _, input_param, *options = inspect.signature(job).parameters.values()
        subparser.add_argument(input_param.name)
        for option in options:
            if option_type := _OPTION_TYPES.get(option.annotation):
                flag = "--" + option.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    type=option_type,
                    default=option.default,
                    help="default: %(default)s",
                )
        subparser.add_argument(
            "--save-as",
            metavar="TABLE",
            help="store the result there instead of showing its top",
        )
        subparser.add_argument(
            "--decimals", type=int, metavar="N", help="round the numbers that are shown"
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job and save or display its result."""
    args = vars(build_arg_parser(available).parse_args(argv))
    job = args.pop("job")
    save_as = args.pop("save_as")
    decimals = args.pop("decimals")
    spark = get_session()
    result_df = job(spark, **args)
    if save_as:
        Table(spark, save_as).replace(result_df)
    else:
        columns_to_round = [
            name
            for name, dtype in result_df.dtypes
            if dtype in ("double", "float") and decimals is not None
        ]
        result_df.withColumns(
            {name: F.round(name, decimals) for name in columns_to_round}
        ).show()


if __name__ == "__main__":
    main()
