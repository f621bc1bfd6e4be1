"""Command-line interface with one subcommand per job and arguments derived from each job's signature."""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from aidlens.errors import JobError
from aidlens.plans import (
    audits,
    drift,
    evaluation,
    exploration,
    freezing,
    history,
    ingestion,
    layers,
    monitoring,
    preparation,
    registry,
    scoring,
    serving,
    training,
    updates,
)
from aidlens.session import build_session
from aidlens.streaming import intake, traffic

_MODULES = (
    *(ingestion, audits, layers, updates, history),
    *(exploration, preparation, training, freezing, registry, evaluation),
    *(scoring, serving, drift, monitoring),
    *(intake, traffic),
)
JOBS: dict[str, Callable] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run a job and print or save its result. Return exit code 1 if the job raises `JobError`."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("save_result")
    show_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("aidlens").setLevel(logging.INFO)
    spark = build_session(f"aidlens {job_name}", dict(options.pop("conf")))
    try:
        result = jobs[job_name](spark, **options)
    except JobError as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1
    if not isinstance(result, DataFrame):
        print(json.dumps(result, ensure_ascii=False, indent=2))
    elif result_path:
        result.write.parquet(result_path)
    else:
        result.show(show_rows, truncate=60)
    return 0


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aidlens", description="Student-aid analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--save-result",
            metavar="PATH",
            help="store the result as Parquet at a new path",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="otherwise print this many rows",
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **_get_argument_options(parameter))
    else:
        option = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            option,
            default=parameter.default,
            help="default: %(default)s",
            **_get_argument_options(parameter),
        )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Return argparse options for a parameter: sequences take multiple values, mappings and dataclasses take JSON."""
    param_type = parameter.annotation
    if get_origin(param_type) is UnionType:
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is bool:
        return {"action": "store_true"}
    if get_origin(param_type) is Sequence:
        return {"nargs": "+", "type": get_args(param_type)[0]}
    if get_origin(param_type) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if dataclasses.is_dataclass(param_type):
        return {
            "type": lambda text: dataclasses.replace(
                parameter.default, **json.loads(text)
            ),
            "metavar": "JSON",
        }
    return {"type": param_type}
