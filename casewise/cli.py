"""The command line: ``python -m casewise JOB INPUT [--output-dir FOLDER]``."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from casewise.plans import (
    bayes,
    classification,
    deployment,
    evaluation,
    feature_selection,
    ingest,
    preparation,
    profiling,
    regression,
    trees,
    visits,
)
from casewise.recipe import Recipe
from casewise.session import build_session
from casewise.storage import Folder
from casewise.streaming import arrivals, monitoring, prediction, training

JOB_MODULES = (
    ingest,
    profiling,
    preparation,
    feature_selection,
    classification,
    bayes,
    trees,
    regression,
    deployment,
    visits,
    evaluation,
    arrivals,
    training,
    prediction,
    monitoring,
)


def positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


OPTIONS = {
    "output_dir": {"help": "folder for the tables that the job publishes"},
    "model_dir": {"help": "folder of a stored model to use instead of training one"},
    "model_name": {
        "help": "the classifier",
        "choices": list(classification.CLASSIFIERS),
    },
    "every": {
        "help": "keep running, and look for new files at an interval such as '5 minutes'"
    },
    "keep_batches": {
        "help": "how many batches superseded output outlasts",
        "type": int,
    },
    "header": {"help": "the CSV header that names the columns of the typed table"},
    "ignored_columns": {"help": "columns that are not features", "nargs": "+"},
    "top": {"help": "how many of the best to keep", "type": positive},
    "folds": {"help": "the number of folds", "type": positive},
}

RECIPE_OPTIONS = {
    field.name: {
        "type": field.type,
        "help": f"{field.metadata['help']} ({field.default})",
    }
    for field in dataclasses.fields(Recipe)
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions that take ``spark`` first and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
        and inspect.signature(function, eval_str=True).return_annotation is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a flag for each optional job parameter."""
    parser = argparse.ArgumentParser(prog="casewise", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, source, *parameters = inspect.signature(job).parameters
        subparser.add_argument("source", metavar=source.upper())
        _add_flags(
            subparser,
            {option: OPTIONS[option] for option in parameters if option in OPTIONS},
        )
        if "recipe" in parameters:
            group = subparser.add_argument_group(
                "experiment", "each job uses those that concern it"
            )
            _add_flags(group, RECIPE_OPTIONS)
        subparser.add_argument(
            "--save", help="write the result here instead of showing its start"
        )
        subparser.set_defaults(job=job)
    return parser


def _add_flags(parser, options: Mapping[str, Mapping]) -> None:
    """Add a flag for each option. Omitted flags fall back to the job's own defaults."""
    for option, kwargs in options.items():
        parser.add_argument(
            "--" + option.replace("_", "-"), default=argparse.SUPPRESS, **kwargs
        )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    parser = build_parser(modules)
    options = vars(parser.parse_args(argv))
    job, source, save_path = (options.pop(name) for name in ("job", "source", "save"))
    if overrides := {
        name: options.pop(name) for name in RECIPE_OPTIONS if name in options
    }:
        try:
            options["recipe"] = Recipe(**overrides)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("casewise").setLevel(logging.INFO)
    spark = build_session(f"casewise {job.__name__}")
    result = job(spark, source, **options)
    if save_path:
        Folder(spark, save_path).write(result)
    else:
        result.show(truncate=False)
