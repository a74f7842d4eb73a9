"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import inspect
import json
import logging
import pkgutil
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

import wayledger
from wayledger.session import build_session

Job = Callable[..., DataFrame]

MART_PACKAGES = (
    "analytics",
    "extracts",
    "incremental",
    "mart",
    "models",
    "plans",
    "quality",
    "reports",
    "sources",
    "streaming",
)

_COMMON_HELP = {
    "data": "folder with <source>.parquet for each source",
    "target": "folder for what the job stores",
    "database": "name under which SQL finds the tables",
    "every": 'keep running, with a batch at this interval, such as "5 minutes"',
}


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = MART_PACKAGES
) -> None:
    """Run the requested job and show its result or write it to `--output`."""
    jobs = find_jobs(packages)
    options = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(wayledger.__name__).setLevel(logging.INFO)

    job = jobs[options["job"]]
    job_kwargs = {
        parameter.name: _resolve_argument(parameter, options)
        for parameter in _get_job_parameters(job)
    }
    result = job(build_session(f"wayledger {options['job']}"), **job_kwargs)
    if options["output"]:
        result.write.parquet(options["output"])
    else:
        result.show(50, truncate=40)


def find_jobs(packages: Sequence[str] = MART_PACKAGES) -> dict[str, Job]:
    """Discover jobs: public functions that take a session and an input and return a DataFrame."""
    module_names = (
        module_info.name
        for package in (import_module(f"wayledger.{name}") for name in packages)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in map(import_module, module_names)
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job(inspect.signature(function))
    }


def _is_job(signature: inspect.Signature) -> bool:
    session_param, input_param, *_ = *signature.parameters, "", ""
    takes_input = session_param == "spark" and (
        input_param == "data" or input_param.endswith("_dir")
    )
    return takes_input and signature.return_annotation == DataFrame.__name__


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _build_parser(jobs: dict[str, Job]) -> ArgumentParser:
    parser = ArgumentParser("wayledger", description=wayledger.__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter.name, parameter.default)
        subparser.add_argument(
            "--output", help="new folder to write the whole result to, as Parquet"
        )
    return parser


def _add_option(parser: ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        parser.add_argument(name, help=_COMMON_HELP.get(name))
    elif is_dataclass(default):
        for field, value in asdict(default).items():
            _add_option(parser, field, value)
    elif name == "properties":
        # Read credentials from a file to keep them out of the process list.
        parser.add_argument(
            flag, type=_json_file, help="JSON file with the connection's settings"
        )
    elif default is None:
        parser.add_argument(flag, help=_COMMON_HELP.get(name))
    elif isinstance(default, tuple):
        parser.add_argument(flag, type=type(default[0]), nargs="+", default=default)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def _json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _resolve_argument(
    parameter: inspect.Parameter, options: dict[str, object]
) -> object:
    if is_dataclass(parameter.default):
        return replace(
            parameter.default, **{f: options[f] for f in asdict(parameter.default)}
        )
    return options[parameter.name]
