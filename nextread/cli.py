"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from nextread import plans, streaming
from nextread.session import build_session
from nextread.settings import FULL_SETTINGS, QUICK_SETTINGS, Settings, apply_overrides
from nextread.sources.sinks import write_table

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Discover functions in the job packages whose first parameters are ``spark, input_dir``."""
    modules = [
        import_module(module.name)
        for package in (plans, streaming)
        for module in iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "nextread", description="Article recommendation on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument(
            "--input", dest="input_dir", required=True, help="input folder"
        )
        command.add_argument(
            "--output", dest="output_dir", required=True, help="output folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name == "settings":
                command.add_argument(
                    "--quick", action="store_true", help="train small models"
                )
                command.add_argument(
                    "--config", type=Path, help="JSON file of changed settings"
                )
                command.add_argument(
                    "--seed", type=int, help="seed of all random choices"
                )
            elif parameter.name != "output_dir":
                _add_option(command, parameter.name, parameter.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result to ``<output>/<job>``, unless it writes its own output."""
    jobs = find_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nextread").setLevel(logging.INFO)
    name = options.pop("job")
    parameters = inspect.signature(jobs[name]).parameters
    if "settings" in parameters:
        options["settings"] = _settings(
            *[options.pop(key) for key in ("quick", "config", "seed")]
        )
    result_dir = None if "output_dir" in parameters else options.pop("output_dir")
    result_df = jobs[name](build_session(), **options)
    if result_dir:
        result_df = write_table(result_df, f"{result_dir}/{name}")
    result_df.show(truncate=60)


def _settings(quick: bool, config_path: Path | None, seed: int | None) -> Settings:
    settings = QUICK_SETTINGS if quick else FULL_SETTINGS
    if config_path:
        settings = apply_overrides(settings, json.loads(config_path.read_text()))
    return settings if seed is None else settings.with_seed(seed)


def _add_option(command: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        command.add_argument(flag, required=True)
        return
    if isinstance(default, tuple):
        type_kwargs = {"type": type(default[0]), "nargs": "+"}
    elif isinstance(default, datetime):
        type_kwargs = {"type": datetime.fromisoformat}
    else:
        type_kwargs = {"type": str if default is None else type(default)}
    command.add_argument(
        flag, default=default, help="default: %(default)s", **type_kwargs
    )
