"""The command line: one subcommand per job, all working in one workspace folder."""

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import Path, PurePosixPath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from modelyard import __version__
from modelyard.errors import DeletedExperimentError, ModelyardError
from modelyard.flowers import DEPLOYED_CLASSIFIER_RUN, DEPLOYED_FEATURE_RUN, FLOWERS
from modelyard.operators.evaluation import confusion_counts, label_scores, with_macro_f1
from modelyard.operators.lineage import trace_feature_files
from modelyard.operators.newton import Settings
from modelyard.operators.scoring import predict
from modelyard.operators.splits import Holdout
from modelyard.plans import feature_jobs, ingest, layers, scoring_jobs, training_jobs
from modelyard.plans.workspace import Workspace
from modelyard.project import DEFAULT_DEGREE, Project
from modelyard.queries.directory import all_queries
from modelyard.session import get_session
from modelyard.sources.catalog import stream_table
from modelyard.sources.file_tree import read_files
from modelyard.sources.files import Location
from modelyard.streaming import features, monitoring, retraining, scoring
from modelyard.tracking import exports, handover, imports, reports
from modelyard.tracking.artifacts import publish_artifacts
from modelyard.tracking.experiments import get_or_create_experiment
from modelyard.tracking.registry import iter_feature_models, load_scoring_model
from modelyard.tracking.runs import get_run

# Each stream's job, the table that it follows, and the run it uses unless told otherwise.
STREAMS = {
    "scoring": (scoring.online_scoring, "score_requests", DEPLOYED_CLASSIFIER_RUN),
    "routed-scoring": (
        scoring.routed_scoring,
        "score_requests",
        DEPLOYED_CLASSIFIER_RUN,
    ),
    "swapping-scoring": (
        retraining.swapping_scoring,
        "score_requests",
        DEPLOYED_CLASSIFIER_RUN,
    ),
    "rejects": (scoring.request_rejects, "score_requests", None),
    "daily-predictions": (
        monitoring.daily_predictions,
        "score_requests",
        DEPLOYED_CLASSIFIER_RUN,
    ),
    "features": (features.continuous_features, "specimen_lines", DEPLOYED_FEATURE_RUN),
    "scaler": (features.running_scaler, "specimens", None),
    "monthly-quality": (
        monitoring.monthly_quality,
        "specimens",
        DEPLOYED_CLASSIFIER_RUN,
    ),
    "retraining": (
        retraining.continuous_retraining,
        "specimens",
        DEPLOYED_CLASSIFIER_RUN,
    ),
    "latest-metrics": (monitoring.latest_metrics, "run_metrics", None),
}

RUN_REPORTS = {
    "overview": reports.run_overview,
    "best": reports.best_runs,
    "settings": reports.compare_settings,
    "experiments": reports.summarise_experiments,
    "audit": reports.audit_runs,
    "models": reports.model_locations,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print its result. Refused input gives a message and status 1."""
    args = build_parser().parse_args(argv)
    project = Project.from_json(args.project.read_text()) if args.project else FLOWERS
    spark = get_session(f"modelyard {args.command}")
    options = (args.history, args.layer_format, args.stand_in)
    workspace = Workspace(spark, args.workspace, project, *options)
    try:
        result = args.handler(workspace, args)
    except (ModelyardError, ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"modelyard {args.command}: {error}", file=sys.stderr)
        return 1
    if not isinstance(result, DataFrame):
        print(result)
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


def build_layers(workspace: Workspace, args: Namespace) -> str:
    """Build the raw, interim and processed datasets, each only if it is missing."""
    lines = _read_text_lines(workspace, args.source) if args.source else None
    run_ids = (args.feature_run, args.classifier_run)
    outcomes = layers.build_layers(workspace, lines, *run_ids, args.target)
    return "\n".join(f"{outcome.action} {outcome.dataset.name}" for outcome in outcomes)


def ingest_raw(workspace: Workspace, args: Namespace) -> Location:
    """Take delivered CSV files over as the raw dataset."""
    return ingest.ingest_raw(workspace, _read_text_lines(workspace, args.source)).folder


def check_raw(workspace: Workspace, args: Namespace) -> str:
    """Check delivered CSV files against the schema and quarantine the lines that break it."""
    return json.dumps(
        ingest.quarantine_raw(
            workspace, _read_text_lines(workspace, args.source)
        ).n_lines
    )


def preview(workspace: Workspace, args: Namespace) -> DataFrame:
    """Show the first rows of a layer."""
    datasets = (
        workspace.raw,
        workspace.interim(args.degree),
        workspace.processed(args.degree),
    )
    return datasets[layers.LAYERS.index(args.layer)].read()


def train_features(workspace: Workspace, args: Namespace) -> str:
    """Fit the feature model on the raw dataset and print the id of its run."""
    return feature_jobs.train_features(
        workspace, args.experiment, args.degree, args.strict
    )


def build_features(workspace: Workspace, args: Namespace) -> Location:
    """Build the interim dataset with a saved feature model."""
    return feature_jobs.build_features(workspace, args.run_id, args.strict).folder


def trace_features(workspace: Workspace, args: Namespace) -> DataFrame:
    """Find which saved feature model built each of some JSON feature files."""
    lines = _read_text_lines(workspace, args.source)
    models = iter_feature_models(workspace.runs)
    traced = trace_feature_files(lines, workspace.project.inputs, models)
    return traced.orderBy(traced["is_source"].desc(), "file_name", "run_id")


def export_features(workspace: Workspace, args: Namespace) -> str:
    """Save a run's feature model in Spark ML's format and print its address."""
    return feature_jobs.export_spark_ml(workspace, args.run_id)


def import_features(workspace: Workspace, args: Namespace) -> str:
    """Take over a feature model saved by Spark ML and print the id of its new run."""
    return feature_jobs.import_spark_ml(workspace, args.source)


def import_model(workspace: Workspace, args: Namespace) -> str:
    """Pair a classifier with a feature model, by run id or address; print the id of the new run."""
    return scoring_jobs.import_model(workspace, args.classifier, args.features)


def train_classifier(workspace: Workspace, args: Namespace) -> str:
    """Train and test a classifier on the interim dataset and print the id of its run."""
    choices = (args.degree, *_parse_training_args(args))
    return training_jobs.train_from_features(
        workspace, *choices, args.feature_run
    ).run_id


def retrain(workspace: Workspace, args: Namespace) -> str:
    """Run the whole cycle on a Parquet table and print the id of the classifier's run."""
    rows = workspace.spark.read.parquet(args.source)
    choices = (args.degree, *_parse_training_args(args))
    return training_jobs.retrain_and_score(
        workspace, rows, *choices, args.fit_on
    ).classifier_run_id


def evaluate(workspace: Workspace, args: Namespace) -> DataFrame:
    """Show a saved classifier's F1 per label on a Parquet table."""
    labelled = workspace.project.labelled(workspace.spark.read.parquet(args.source))
    scored = predict(labelled, load_scoring_model(workspace.runs, args.run_id))
    return with_macro_f1(
        label_scores(confusion_counts(scored, workspace.project.label))
    )


def batch_score(workspace: Workspace, args: Namespace) -> Location:
    """Score the interim dataset with a saved classifier into the processed dataset."""
    return scoring_jobs.batch_score(workspace, args.run_id, args.degree).folder


def score_raw(workspace: Workspace, args: Namespace) -> DataFrame:
    """Score the raw dataset directly, keeping the true label beside the prediction."""
    return scoring_jobs.score_raw(workspace, args.run_id, args.strict, args.feature_run)


def score_new(workspace: Workspace, args: Namespace) -> Location:
    """Score the rows that a Parquet table has gained since the last call."""
    rows = workspace.spark.read.parquet(args.source)
    return scoring_jobs.score_new_rows(workspace, rows, args.run_id).folder


def rescore(workspace: Workspace, args: Namespace) -> DataFrame:
    """Score a Parquet table, upsert it into the prediction table and count the changes."""
    rows = workspace.spark.read.parquet(args.source)
    return (
        scoring_jobs.upsert_predictions(workspace, rows, args.run_id)
        .groupBy("action")
        .count()
    )


def score(workspace: Workspace, args: Namespace) -> str:
    """Print the label of one row of numbers."""
    model = load_scoring_model(workspace.runs, args.classifier_run, args.feature_run)
    return (
        scoring_jobs.score_rows(workspace.spark, model, [args.values])
        .first()
        .prediction
    )


def stream(workspace: Workspace, args: Namespace) -> DataFrame:
    """Follow a table with a streaming job, resuming where it last stopped."""
    build, table, default_run = STREAMS[args.job]
    run_ids = [args.run or default_run] if default_run else []
    job = build(workspace, stream_table(workspace.spark, args.source, table), *run_ids)
    return job.catch_up() if args.once else job.serve()


def experiment(workspace: Workspace, args: Namespace) -> str:
    """Print the id of an experiment, creating it if the name is new."""
    chosen = get_or_create_experiment(workspace.runs, args.name)
    if chosen.outcome == "refused":
        raise DeletedExperimentError(f"experiment {args.name} is deleted")
    return chosen.experiment_id


def show_run(workspace: Workspace, args: Namespace) -> str:
    """Print one run with its parameters, tags and latest metrics."""
    return json.dumps(
        asdict(get_run(workspace.runs, args.run_id)), indent=2, sort_keys=True
    )


def report(workspace: Workspace, args: Namespace) -> DataFrame:
    """Show a report over all tracked runs."""
    return RUN_REPORTS[args.name](workspace.runs)


def import_runs(workspace: Workspace, args: Namespace) -> str:
    """Merge a tracking folder into the tracking tables and count what was refused."""
    files = read_files(Location(workspace.spark, args.source))
    merged = imports.import_everything(workspace.runs, files)
    return "\n".join(
        f"{name}: {done.quarantined.count()} refused" for name, done in merged.items()
    )


def export_runs(workspace: Workspace, args: Namespace) -> str:
    """Export all runs as a table of tracking files, and count what was set aside."""
    spark, store = workspace.spark, workspace.runs
    done = exports.export_everything(store, Location(spark, args.target))
    outcomes = {"exported": done.files, "set_aside": done.set_aside}
    if args.tree:
        outcomes["not_in_tree"] = exports.write_tracking_folder(
            store, done.files, Location(spark, args.tree)
        )
    return json.dumps({name: files.count() for name, files in outcomes.items()})


def archive_runs(workspace: Workspace, args: Namespace) -> str:
    """Write all runs and models to a new folder that can serve as --history."""
    workspace.runs.archive(args.target)
    return args.target


def publish(workspace: Workspace, args: Namespace) -> DataFrame:
    """Copy a tracking folder's staged model files to their runs' artifact locations."""
    files = read_files(Location(workspace.spark, args.source))
    return publish_artifacts(workspace.runs, files).published


def publish_models(workspace: Workspace, args: Namespace) -> DataFrame:
    """Write all saved models to their runs' artifact locations; show refused ones first."""
    done = handover.publish_models(workspace.runs)
    listed = done.published.unionByName(done.refused, allowMissingColumns=True)
    return listed.orderBy(listed["reason"].asc_nulls_last(), "run_id", "kind")


def query(workspace: Workspace, args: Namespace) -> DataFrame | str:
    """Run a ready-made query on the tables in --history, or list them all."""
    queries = all_queries()
    if args.name is None:
        return "\n".join(
            f"{name}: {function.__doc__}" for name, function in queries.items()
        )
    if workspace.history is None:
        raise ValueError("name the folder of tables with --history")
    return queries[args.name](workspace.spark, workspace.history)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="modelyard", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument(
        "--workspace", required=True, help="folder that all executors can write"
    )
    parser.add_argument(
        "--history", help="read-only folder of earlier run and model tables"
    )
    parser.add_argument(
        "--project", type=Path, help="JSON file; the flower project by default"
    )
    parser.add_argument("--layer-format", choices=("json", "parquet"), default="json")
    parser.add_argument(
        "--stand-in", help="a folder that stands for all artifact locations"
    )
    parser.add_argument(
        "--output", help="write a resulting table here instead of showing it"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many rows of a table to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(handler: Callable, *positionals: str) -> ArgumentParser:
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    for add_commands in (
        _data_commands,
        _training_commands,
        _scoring_commands,
        _run_commands,
    ):
        add_commands(command)
    return parser


def _data_commands(command: Callable[..., ArgumentParser]) -> None:
    building = command(build_layers)
    building.add_argument(
        "target", choices=layers.LAYERS, nargs="?", default="processed"
    )
    building.add_argument(
        "--source", help="CSV files, needed while the raw layer is missing"
    )
    building.add_argument("--feature-run", default=DEPLOYED_FEATURE_RUN)
    building.add_argument("--classifier-run", default=DEPLOYED_CLASSIFIER_RUN)
    command(ingest_raw, "source")
    command(check_raw, "source")
    command(trace_features, "source")
    _add_strict_arg(command(build_features, "run_id"))
    _add_degree_arg(command(preview)).add_argument("layer", choices=layers.LAYERS)


def _training_commands(command: Callable[..., ArgumentParser]) -> None:
    _add_strict_arg(_add_degree_arg(command(train_features))).add_argument(
        "--experiment"
    )
    command(export_features, "run_id")
    command(import_features, "source")
    command(import_model, "classifier", "features")
    training = _add_training_args(command(train_classifier))
    training.add_argument(
        "--feature-run", help="the model behind features built elsewhere"
    )
    cycle = _add_training_args(command(retrain, "source"))
    cycle.add_argument("--fit-on", choices=("all", "train"), default="all")
    command(evaluate, "run_id", "source")


def _scoring_commands(command: Callable[..., ArgumentParser]) -> None:
    batch = command(batch_score, "run_id")
    batch.add_argument("degree", type=int, nargs="?", default=DEFAULT_DEGREE)
    _add_feature_run_arg(_add_strict_arg(command(score_raw, "run_id")))
    command(score_new, "run_id", "source")
    command(rescore, "run_id", "source")
    single = _add_feature_run_arg(command(score))
    single.add_argument("values", type=float, nargs="+", help="one number per input")
    single.add_argument("--classifier-run", default=DEPLOYED_CLASSIFIER_RUN)
    streaming = command(stream)
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument("source", help="the folder that holds the job's table")
    streaming.add_argument("--run", help="the run of the model to use")
    streaming.add_argument("--once", action="store_true", help="stop after catching up")


def _run_commands(command: Callable[..., ArgumentParser]) -> None:
    command(experiment, "name")
    command(show_run, "run_id")
    command(report).add_argument("name", choices=RUN_REPORTS)
    command(query).add_argument(
        "name", nargs="?", choices=all_queries(), metavar="NAME"
    )
    command(import_runs, "source")
    command(export_runs, "target").add_argument(
        "--tree", help="also lay the files out here"
    )
    command(archive_runs, "target")
    command(publish, "source")
    command(publish_models)


def _add_degree_arg(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--degree", type=int, default=DEFAULT_DEGREE)
    return parser


def _add_strict_arg(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--strict", action="store_true", help="fail rather than set rows aside"
    )
    return parser


def _add_feature_run_arg(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--feature-run", help="by default the one that the classifier names"
    )
    return parser


def _add_training_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "-C", type=float, default=Settings.c, help="smaller keeps fewer terms"
    )
    parser.add_argument("--max-iter", type=int, default=Settings.max_iter)
    parser.add_argument("--test-share", type=float, default=Holdout.test_share)
    parser.add_argument("--seed", type=int, default=Holdout.seed)
    return _add_degree_arg(parser)


def _parse_training_args(args: Namespace) -> tuple[Settings, Holdout]:
    return Settings(args.C, args.max_iter), Holdout(args.test_share, args.seed)


def _read_text_lines(workspace: Workspace, path: str) -> DataFrame:
    if PurePosixPath(Location(workspace.spark, path).uri).is_relative_to(
        workspace.raw.folder.uri
    ):
        raise ValueError("deliveries must lie outside the raw dataset's own folder")
    return workspace.spark.read.text(path).selectExpr(
        "_metadata.file_name", "value AS line"
    )
