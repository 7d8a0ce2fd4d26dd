"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from reelforge.errors import JobError
from reelforge.operators.learning.models import (
    HitClassifier,
    RatingRegressor,
    TreeSettings,
)
from reelforge.plans import (
    catalog,
    enrichment,
    features,
    ingest,
    insights,
    ratings,
    recommend,
    refresh,
    scoring,
    search,
    segments,
    serving,
    training,
    validation,
)
from reelforge.runtime import build_session
from reelforge.sources import files
from reelforge.sources.dataset import Folders
from reelforge.streaming import catalog as catalog_stream
from reelforge.streaming import ratings as rating_streams
from reelforge.streaming import requests as request_streams
from reelforge.streaming.arrivals import Arrivals

log = logging.getLogger(__name__)

_JOB_MODULES = [
    ingest,
    catalog,
    enrichment,
    ratings,
    insights,
    segments,
    search,
    recommend,
    serving,
    features,
    training,
    scoring,
    validation,
    refresh,
    rating_streams,
    catalog_stream,
    request_streams,
]
# A job exits with a failure code if any result row matches its predicate.
_FAILURE_CONDITIONS = {
    validation.validate_rating_model: "NOT passed",
    validation.verify_saved_classifier: "changed_by_reload > 0",
    refresh.retrain_all_models: f"status = '{refresh.FAILED}'",
}
# Help text by parameter name, shared across jobs.
_OPTION_HELP = {
    "data_dir": "folders of tables; the first that holds a table wins",
    "output_dir": "where the job writes; without it, a new folder under spark.checkpoint.dir",
    "model_dir": "the folder of the models; without it, they are trained for this run only",
    "rules_dir": "the folder of the saved genre rules",
    "store_dir": "the folder of a serving state, saved neighbours or a rating matrix; without it, the tables are read",
    "delivery_dir": "the folder of the new ratings and enriched_movies",
    "delivery_name": "a name by which to know the delivery again; without it, it is known by its files",
    "folder": "the folder in which files arrive",
    "file_format": "parquet or csv",
    "files_per_batch": "the most files that one micro-batch takes",
    "follow": "keep waiting for new files instead of stopping",
    "k": "the length of each list",
    "size": "the number of movies to keep",
    "seed": "the seed of all random choices",
    "display_decimals": "round the measures to so many decimals",
    "pattern": "read the CSV files with such a name, as in stats_*.csv",
    "test_share": "the share of the rows that go to the test side",
    "train_share": "each user's chance of going to the train side",
    "min_score": "the score, out of 100, that a match must exceed",
    "recall": "the share of close matches that must be found",
    "min_voters": "the voters that a movie needs for its co-ratings to be trusted",
    "min_support": "the share of all movies that a genre set must be found in",
    "min_confidence": "the share of a rule's movies for which it must hold",
    "min_weight": "the share of its movie's norm below which a rating is sampled",
    "perplexity": "about how many neighbours each movie keeps close",
    "iterations": "the number of steps that fit the map",
    "block_movies": "the number of movies that one task moves on the map",
    "reconcile": "map the provider's genres onto those of the models",
    "cut_off": "the score from which a row is flagged",
    "shrinkage": "the number of ratings at which a user or movie gets half of its apparent offset",
    "sweeps": "how often the offsets of movies and users are fitted in turn",
    "clusters": "the number of segments",
    "starts": "the number of k-means runs, of which the tightest is kept",
    "rebuild": "replace a store that is already there",
    "reuse": "evaluate a model that is already saved instead of training",
    "preset": "the size of the ensemble",
}
DEFAULT_OPTION_HELP = "see the description above"


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that take ``spark`` as first parameter and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
        and typing.get_type_hints(function)["return"] is DataFrame
    }


def _get_job_parameters(job: Callable) -> list[tuple[str, typing.Any, typing.Any]]:
    """Return the name, type and default of each parameter after ``spark``."""
    hints = typing.get_type_hints(job)
    return [
        (name, hints[name], param.default)
        for name, param in list(inspect.signature(job).parameters.items())[1:]
    ]


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    param_type: typing.Any,
    default: typing.Any,
) -> None:
    flag = "--" + name.replace("_", "-")
    help_text = _OPTION_HELP.get(name, DEFAULT_OPTION_HELP)
    if param_type == Folders:
        parser.add_argument(flag, nargs="+", required=True, help=help_text)
    elif param_type is TreeSettings:
        _add_option(parser, "preset", str, "full")
        for field, field_type in typing.get_type_hints(TreeSettings).items():
            parser.add_argument(
                "--" + field.replace("_", "-"),
                type=field_type,
                help="overrides the preset",
            )
    elif param_type is Arrivals:
        parser.add_argument(
            flag, dest="folder", required=True, help=_OPTION_HELP["folder"]
        )
        for field in dataclasses.fields(Arrivals)[1:]:
            _add_option(parser, field.name, type(field.default), field.default)
    elif param_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True, help=help_text.split(";")[0])
    else:
        choices = list(HitClassifier.PRESETS) if name == "preset" else None
        base_type = next(iter(typing.get_args(param_type)), param_type)
        help_with_default = help_text + (
            "" if default is None else f" (default: {default})"
        )
        parser.add_argument(
            flag,
            type=base_type,
            default=default,
            choices=choices,
            help=help_with_default,
        )


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its subcommand description."""
    parser = argparse.ArgumentParser(
        prog="reelforge", description="Runs one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(command, *parameter)
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="result rows to print (default: 20)",
        )
    return parser


def _resolve_argument(
    options: argparse.Namespace, name: str, param_type: typing.Any
) -> typing.Any:
    if not dataclasses.is_dataclass(param_type):
        return getattr(options, name)
    values = {
        field.name: getattr(options, field.name)
        for field in dataclasses.fields(param_type)
    }
    if param_type is Arrivals:
        return Arrivals(**values)
    model_class = (
        RatingRegressor
        if options.job is training.train_rating_regressor
        else HitClassifier
    )
    overrides = {field: value for field, value in values.items() if value is not None}
    return dataclasses.replace(model_class.PRESETS[options.preset], **overrides)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    """Run one job and return the exit code: 0 on success, 1 if its check fails, 2 if it cannot run."""
    options = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("reelforge").setLevel(logging.INFO)
    spark, job = build_session(), options.job
    try:
        if options.save and files.exists(spark, options.save):
            raise JobError(f"{options.save} exists already; --save needs a new folder.")
        result = job(
            spark,
            **{
                name: _resolve_argument(options, name, param_type)
                for name, param_type, _ in _get_job_parameters(job)
            },
        )
    except JobError as error:
        log.error("%s", error)
        return 2
    if options.save:
        result.write.parquet(options.save)
        result = spark.read.parquet(options.save)
    if options.show:
        result.show(options.show, truncate=60)
    return int(
        job in _FAILURE_CONDITIONS
        and not result.filter(_FAILURE_CONDITIONS[job]).isEmpty()
    )
