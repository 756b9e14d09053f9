"""Command-line interface with one subcommand per job and one flag per job option."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from types import UnionType
from typing import Any

from tillbook.plans.registry import JOBS, Job
from tillbook.session import build_session


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


class _StoreDictAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(namespace, self.dest, dict(values))


_ARGUMENT_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": _parse_timestamp, "metavar": "TIME"},
    Sequence: {"nargs": "*", "metavar": "VALUE"},
    Mapping: {
        "nargs": "*",
        "type": _parse_key_value,
        "action": _StoreDictAction,
        "metavar": "KEY=VALUE",
    },
}


def _get_argument_kwargs(annotation: Any) -> dict[str, Any]:
    if isinstance(annotation, UnionType):
        annotation = typing.get_args(annotation)[0]
    arg_type = typing.get_origin(annotation) or annotation
    return _ARGUMENT_KWARGS_BY_TYPE.get(arg_type, {"type": arg_type})


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [option for option in parameters if option.kind is option.KEYWORD_ONLY]


def _get_date_defaults(run_at: datetime) -> dict[str, date | datetime]:
    """Derive default date options from ``run_at``: the run date and the previous month's range."""
    previous_month_end = run_at.date().replace(day=1) - timedelta(days=1)
    return {
        "run_at": run_at,
        "first_date": run_at.date(),
        "last_date": run_at.date(),
        "start": previous_month_end.replace(day=1),
        "end": previous_month_end,
    }


def _add_job_parser(subparsers: Any, name: str, job: Job, now: datetime) -> None:
    description = inspect.getdoc(job)
    job_parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    job_parser.add_argument(
        "--data", required=True, help="the folder of the stored tables"
    )
    job_parser.add_argument(
        "--save", help="write the result as Parquet instead of showing its start"
    )
    for option in _get_job_options(job):
        default = _get_date_defaults(now).get(option.name, option.default)
        job_parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            required=option.name == "out",
            default=argparse.SUPPRESS,
            help=f"default: {default}" if default else None,
            **_get_argument_kwargs(option.annotation),
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Any failure ends the process with a traceback and a non-zero status."""
    now = datetime.now(UTC).replace(microsecond=0)
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Run a back-office job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_job_parser(subparsers, name, job, now)
    args = vars(parser.parse_args(argv))
    job = JOBS[args["job"]]
    resolved_args = _get_date_defaults(args.get("run_at", now)) | args
    option_names = {option.name for option in _get_job_options(job)}
    options = {
        name: value for name, value in resolved_args.items() if name in option_names
    }

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    result_df = job(build_session(f"tillbook {args['job']}"), args["data"], **options)
    if args["save"]:
        result_df.write.parquet(args["save"])
    else:
        result_df.show(truncate=40)
