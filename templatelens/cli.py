"""Run a job by name: ``python -m templatelens JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from templatelens.plans import (
    catalogs,
    contents,
    factory_analysis,
    reconciliation,
    shredding,
    streams,
    template_changes,
    template_imports,
)
from templatelens.session import build_session, staging

_JOB_MODULES = (
    template_imports,
    shredding,
    template_changes,
    factory_analysis,
    catalogs,
    reconciliation,
    contents,
    streams,
)
_PARSERS = {int: int, date: date.fromisoformat, str: str}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(
    arguments: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the selected job, save or preview its result, and clean up its staging data."""
    jobs = discover_jobs(modules)
    options = vars(_build_parser(jobs).parse_args(arguments))
    job = jobs[options.pop("job")]
    save_dir = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session()
    with staging(spark):
        result = job(spark, **options)
        if save_dir:
            result.write.parquet(save_dir)
        else:
            result.show(num_rows, truncate=40)


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="templatelens", description="Run a job by name."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("data_dir", help="the folder that holds the job's input")
        command.add_argument(
            "--save", metavar="DIR", help="write the result to this new folder"
        )
        command.add_argument(
            "--show", metavar="N", type=int, default=20, help="else print N rows"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            param_type = (*get_args(parameter.annotation), parameter.annotation)[0]
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_PARSERS[param_type],
                nargs="+" if isinstance(parameter.default, tuple) else None,
                default=parameter.default,
            )
    return parser
