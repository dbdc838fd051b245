"""Command-line interface with one subcommand per job."""

import argparse
import importlib
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.archive_models import ArchiveModels
from hazecast.jobs.forecast import run_forecast
from hazecast.jobs.prepare import load_observations, run_preparation
from hazecast.jobs.refresh import ObservationStore
from hazecast.jobs.retrain import run_retraining
from hazecast.jobs.revisions import CurrentReadings
from hazecast.jobs.score import run_scoring
from hazecast.jobs.train import DEFAULT_RECIPE, Recipe, load_metrics, run_training
from hazecast.jobs.tune import run_tuning
from hazecast.jobs.workflow import Folders, run_workflow, workflow_summary
from hazecast.models.forecasting import Forecaster
from hazecast.models.settings import expand_grid, from_record
from hazecast.models.storage import load_models
from hazecast.operators.grid import CAUSAL_GRID, TRAINING_GRID
from hazecast.schema import POLLUTANTS, TABLE_SCHEMAS
from hazecast.session import build_session
from hazecast.sources import versions
from hazecast.sources.feed import FORMS, Feed
from hazecast.sources.stored_table import obsolete_paths
from hazecast.sources.tables import read_parquet, read_thresholds
from hazecast.streaming.base import LiveTable, stream_parquet
from hazecast.streaming.features import LiveFeatures
from hazecast.streaming.ingest import ExportIngest, ReadingIngest
from hazecast.streaming.levels import LiveAlignment, LiveExceedances
from hazecast.streaming.serving import LiveForecasts, LiveScores

Arguments = argparse.Namespace

# Source table for each streaming job.
_STREAMS = {
    "exports": "export_files",
    "readings": "readings",
    "alignment": "readings",
    "exceedances": "readings",
    "features": "readings",
    "scores": "prediction_log",
}


def _ready_made_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"hazecast.plans.{module_name}"), function_name
        )
    except (ImportError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {name!r}") from None


_OPTIONS = {
    "feed": {"help": "the raw readings"},
    "readings": {"help": "Parquet table of readings, with their arrival times"},
    "revisions": {"help": "Parquet table of corrections and withdrawals"},
    "observations": {
        "help": "output folder of 'prepare', or a Parquet table of observations"
    },
    "requests": {"help": "Parquet table of forecast requests"},
    "models": {"help": "model folder"},
    "output": {"help": "folder to publish the result in"},
    "kind": {"choices": _STREAMS, "help": "which live table to keep"},
    "source": {"help": "folder in which Parquet files arrive"},
    "query": {
        "type": _ready_made_query,
        "help": "such as monitoring.exceedance_episodes",
    },
    "tables": {"help": "folder of the Parquet input tables"},
    "pollutant": {"choices": POLLUTANTS, "help": "whose model to tune"},
    "folder": {"help": "a folder that holds versions"},
    "--form": {
        "choices": FORMS,
        "default": "readings",
        "help": "how the readings are delivered",
    },
    "--time-format": {
        "help": "Spark pattern of the exports' times, such as 'dd/MM/yyyy HH:mm'"
    },
    "--thresholds": {
        "help": "Parquet table of thresholds, in place of the built-in ones"
    },
    "--candidates": {
        "type": Path,
        "help": "JSON file of the settings to try per pollutant",
    },
    "--causal": {
        "action": "store_true",
        "help": "keep each row's own value out of its features",
    },
    "--all-inputs": {
        "action": "store_true",
        "help": "compute every model input; set none to 0",
    },
    "--period": {
        "choices": ("day", "week", "month"),
        "default": "month",
        "help": "partition size",
    },
    "--site-buckets": {
        "type": int,
        "default": 32,
        "help": "partitions of the live features",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
}


def prepare(spark: SparkSession, args: Arguments) -> None:
    """Build the observation table from raw readings."""
    version = run_preparation(spark, _build_feed(args), args.output)
    print(json.dumps({"output": version.path(), **version.details}, indent=1))


def train(spark: SparkSession, args: Arguments) -> None:
    """Cross-validate, fit and save one model per pollutant."""
    run_training(spark, _build_feed(args), args.models, _build_training_config(args))
    load_metrics(spark, args.models).show(truncate=False, vertical=True)


def fit(spark: SparkSession, args: Arguments) -> None:
    """Fit and save one model per pollutant on prepared observations, without cross-validation."""
    print(", ".join(_build_archive_models(spark, args).fit()))


def tune(spark: SparkSession, args: Arguments) -> None:
    """Tune hyperparameters for one pollutant by cross-validation and save the best model."""
    candidates = _build_training_config(args).candidates[args.pollutant]
    table = _build_archive_models(spark, args).table
    for record in run_tuning(table, args.pollutant, candidates, args.models):
        print(json.dumps(record, default=str))


def retrain(spark: SparkSession, args: Arguments) -> None:
    """Retrain on new readings and publish the models that outperform the saved ones."""
    run_retraining(spark, _build_feed(args), args.models).show()


def score(spark: SparkSession, args: Arguments) -> None:
    """Score new readings with saved models and write actual and predicted values."""
    print(run_scoring(spark, args.models, _build_feed(args), args.output).path())


def forecast(spark: SparkSession, args: Arguments) -> None:
    """Generate the requested forecasts with saved models."""
    version = run_forecast(
        args.models,
        _read_observations(spark, args.observations),
        read_parquet(spark, args.requests, TABLE_SCHEMAS["forecast_requests"]),
        read_thresholds(spark, args.thresholds),
        args.output,
        zero_fill=not args.all_inputs,
    )
    print(version.path())


def run(spark: SparkSession, args: Arguments) -> None:
    """Prepare, train and forecast, skipping the stages that are up to date."""
    folders = Folders.below(args.output)
    run_workflow(
        spark,
        _build_feed(args),
        args.requests,
        folders,
        args.thresholds,
        _build_training_config(args),
    )
    workflow_summary(spark, folders).orderBy("pollutant", "status").show()


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge newly received readings into stored observations."""
    store = ObservationStore(spark, args.output, args.period)
    store.refresh(read_parquet(spark, args.readings, TABLE_SCHEMAS["readings"]))
    store.history().orderBy("batch_start", ascending=False).show()


def revise(spark: SparkSession, args: Arguments) -> None:
    """Upsert revisions into the current readings table, running the initial load if needed."""
    table = CurrentReadings(spark, args.output, args.period)
    table.load(read_parquet(spark, args.readings, TABLE_SCHEMAS["readings"]))
    table.revise(
        read_parquet(spark, args.revisions, TABLE_SCHEMAS["reading_revisions"])
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Update a live table from a stream of incoming files."""
    thresholds = read_thresholds(spark, args.thresholds)
    table_factories = {
        "exports": lambda: ExportIngest(spark, args.output),
        "readings": lambda: ReadingIngest(spark, args.output, args.period),
        "alignment": lambda: LiveAlignment(spark, args.output, args.period),
        "exceedances": lambda: LiveExceedances(
            spark, args.output, thresholds, args.period
        ),
        "features": lambda: LiveFeatures(spark, args.output, args.site_buckets),
        "scores": lambda: LiveScores(spark, args.output),
    }
    _run_stream(table_factories[args.kind](), args, _STREAMS[args.kind])


def serve(spark: SparkSession, args: Arguments) -> None:
    """Serve forecasts for a stream of incoming request files."""
    thresholds = read_thresholds(spark, args.thresholds)
    forecaster = Forecaster(
        load_models(spark, args.models), thresholds, not args.all_inputs
    )
    table = LiveForecasts(spark, args.output, forecaster)
    table.publish_snapshot(_read_observations(spark, args.observations))
    _run_stream(table, args, "forecast_requests")


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query and publish its result as Parquet."""
    with versions.publish(spark, args.output) as version:
        args.query(spark, args.tables).write.parquet(version.path("rows"))
    print(version.path("rows"))


def obsolete(spark: SparkSession, args: Arguments) -> None:
    """List obsolete paths in a versioned folder without deleting them."""
    for path in obsolete_paths(spark, args.folder):
        print(path)


_COMMANDS: dict[Callable[[SparkSession, Arguments], None], str] = {
    prepare: "feed output --form --time-format",
    train: "feed models --form --time-format --candidates --causal",
    fit: "observations models --candidates --causal",
    tune: "pollutant observations models --candidates --causal",
    retrain: "feed models --form --time-format",
    score: "models feed output --form --time-format",
    forecast: "models observations requests output --thresholds --all-inputs",
    run: "feed requests output --form --time-format --thresholds --candidates --causal",
    refresh: "readings output --period",
    revise: "readings revisions output --period",
    stream: "kind source output --thresholds --period --site-buckets --every",
    serve: "models observations source output --thresholds --all-inputs --every",
    query: "query tables output",
    obsolete: "folder",
}


def _build_feed(args: Arguments) -> Feed:
    return Feed(args.feed, args.form, args.time_format)


def _run_stream(table: LiveTable, args: Arguments, source_table: str) -> None:
    stream_df = stream_parquet(table.spark, args.source, TABLE_SCHEMAS[source_table])
    table.start(stream_df, args.every).awaitTermination()


def _read_observations(spark: SparkSession, path: str) -> DataFrame:
    if versions.latest(spark, path):
        return load_observations(spark, path)
    return read_parquet(spark, path, TABLE_SCHEMAS["observation_archive"])


def _build_archive_models(spark: SparkSession, args: Arguments) -> ArchiveModels:
    config = _build_training_config(args)
    settings = {
        pollutant: candidates[0] for pollutant, candidates in config.candidates.items()
    }
    return ArchiveModels(
        _read_observations(spark, args.observations), args.models, config.grid, settings
    )


def _build_training_config(args: Arguments) -> Recipe:
    candidates = dict(DEFAULT_RECIPE.candidates)
    if args.candidates:
        for pollutant, search_space in json.loads(args.candidates.read_text()).items():
            is_grid = isinstance(search_space, dict)
            settings = (
                expand_grid(search_space, pollutant)
                if is_grid
                else map(from_record, search_space)
            )
            candidates[pollutant] = tuple(settings)
    return Recipe(candidates, CAUSAL_GRID if args.causal else TRAINING_GRID)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        "hazecast", description="Air-quality jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in options.split():
            subparser.add_argument(name, **_OPTIONS[name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hazecast").setLevel(logging.INFO)
    args.job(SparkSession.getActiveSession() or build_session(), args)
