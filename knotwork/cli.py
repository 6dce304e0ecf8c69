"""Run a job from the command line."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from types import ModuleType

from pyspark.sql import SparkSession

from knotwork import jobs
from knotwork.session import build_session


def get_module_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module that take `spark` followed by `data_dir` or `graph_dir`."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2]
        in (["spark", "data_dir"], ["spark", "graph_dir"])
    }


def find_jobs() -> dict[str, Callable]:
    """Return all graph jobs, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(jobs.__path__)
        if module.name != "tables"
    )
    modules = (
        importlib.import_module(f"{jobs.__name__}.{name}") for name in module_names
    )
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def parse_job_arguments(job: Callable, settings: Sequence[str]) -> dict:
    """Parse NAME=VALUE settings as JSON or plain text. A JSON object overrides the fields of a dataclass default."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    arguments = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}; it takes {list(parameters)}."
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        default = parameters[name].default
        arguments[name] = replace(default, **value) if is_dataclass(default) else value
    return arguments


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    of: ModuleType | None = None,
) -> None:
    """Run a graph job, or a job from the module `of` if given."""
    available_jobs = get_module_jobs(of) if of else find_jobs()
    parser = argparse.ArgumentParser(
        prog=f"python -m {of.__package__ if of else __package__}",
        description=__doc__,
        epilog="jobs:\n"
        + "\n".join(
            f"  {name}: {job.__doc__.splitlines()[0]}"
            for name, job in available_jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=available_jobs, metavar="job")
    parser.add_argument(
        "data_dir",
        help="the folder of the source tables, or the graph for a job that reads no other",
    )
    parser.add_argument(
        "settings",
        nargs="*",
        metavar="NAME=VALUE",
        help="parameters of the job, such as output_dir",
    )
    parser.add_argument(
        "--result",
        help="write the result to this new Parquet folder instead of showing a few rows",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    options = parser.parse_args(argv)
    job = available_jobs[options.job]
    try:
        arguments = parse_job_arguments(job, options.settings)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    result = job(spark or build_session(options.master), options.data_dir, **arguments)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show()
