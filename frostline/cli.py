"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args

from frostline import jobs
from frostline.plans.alerts.scheduled import StagingTestsFailed
from frostline.session import build_session

_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    float: float,
}
# CLI overrides for the job defaults: the price list's effective date defaults to today.
_COMMAND_LINE_DEFAULTS = {"effective_date": None}
_INPUTS = {
    "data_dir": "folder of the input tables",
    "topics": "kafka://host:port, or a folder",
}


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _, input_param, *params = inspect.signature(job).parameters.values()
    subparser.add_argument(input_param.name, help=_INPUTS[input_param.name])
    subparser.add_argument(
        "--result", help="write the result to this new Parquet folder"
    )
    for param in params:
        flag = f"--{param.name.replace('_', '-')}"
        if param.default is False:
            subparser.add_argument(flag, action="store_true")
            continue
        default = _COMMAND_LINE_DEFAULTS.get(param.name, param.default)
        param_type, *_ = get_args(param.annotation) or [param.annotation]
        converter = _PARSERS.get(param_type, str)
        subparser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="frostline", description="Run a cold-chain job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show or write its result. Return 1 if failed data tests blocked the alerts."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        result_df = getattr(jobs, job_name)(
            build_session(f"frostline {job_name}"), **options
        )
    except StagingTestsFailed as exc:
        print(exc, file=sys.stderr)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=40)
    return 0
