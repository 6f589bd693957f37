"""Command-line interface: one subcommand per job, with an option for each job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from gradetrail.catalogue import discover_jobs
from gradetrail.errors import DataCheckError, SchemaError
from gradetrail.session import build_session
from gradetrail.sources.store import Store

_OPTION_TYPES = {int: int, date: date.fromisoformat, str | None: str}
_LIST_TYPES = {tuple[date, ...]: date.fromisoformat, tuple[str, ...]: str}


def _add_job_subcommand(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    summary = description.partition("\n")[0]
    subparser = subparsers.add_parser(name, help=summary, description=description)
    subparser.set_defaults(job=job)
    subparser.add_argument("input_dir", help="the folder to read")
    subparser.add_argument("output_dir", help="the store to publish in")
    for parameter in inspect.signature(job).parameters.values():
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.annotation is bool:
            subparser.add_argument(flag, action="store_true")
        elif parameter.annotation in _LIST_TYPES:
            arg_type = _LIST_TYPES[parameter.annotation]
            subparser.add_argument(
                flag, type=arg_type, nargs="+", default=parameter.default
            )
        elif parameter.annotation in _OPTION_TYPES and parameter.name != "output_dir":
            arg_type = _OPTION_TYPES[parameter.annotation]
            default = (
                date.today() if parameter.name == "run_date" else parameter.default
            )
            subparser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gradetrail", description="Build school inspection histories."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        _add_job_subcommand(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, show its first rows and print the current paths of the store's tables.

    If the job does not write its own output, its result is published under the job's name.
    """
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gradetrail").setLevel(logging.INFO)
    spark = build_session()
    store = Store(spark, options["output_dir"])
    try:
        if "output_dir" in inspect.signature(job).parameters:
            result = job(spark, **options)
        else:
            del options["output_dir"]
            result = store.publish(job.__name__, job(spark, **options))
    except (DataCheckError, SchemaError, FileNotFoundError) as error:
        raise SystemExit(f"{job.__name__} stopped: {error}") from error
    result.show(truncate=40)
    snapshot = store.snapshot()
    for name in sorted(snapshot.tables):
        print(f"{name}: {' '.join(snapshot.paths(name))}")
