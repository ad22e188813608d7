"""Run one corpus job: ``python -m nextread.llm JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from nextread.llm import jobs
from nextread.session import build_session
from nextread.sources.sinks import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result to ``<output>/<job>`` as Parquet."""
    parser = argparse.ArgumentParser("nextread.llm", description=jobs.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__:
            command = subparsers.add_parser(
                name, help=inspect.getdoc(job).splitlines()[0]
            )
            command.add_argument(
                "--input", required=True, help="folder of the input tables"
            )
            command.add_argument("--output", required=True, help="output folder")
    options = parser.parse_args(argv)
    job = getattr(jobs, options.job)
    writes_files = "output_dir" in inspect.signature(job).parameters
    job_args = [options.input, options.output] if writes_files else [options.input]
    write_table(
        job(build_session(), *job_args), f"{options.output}/{options.job}"
    ).show(truncate=60)


if __name__ == "__main__":
    main()
