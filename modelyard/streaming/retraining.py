"""Retrain on incoming labelled rows while a separate stream keeps scoring requests.

The two jobs coordinate only through the deployments table: one commits the deployed run ID, and
the other looks it up before each batch. Either can stop and resume independently.
"""

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.text import column
from modelyard.models import ScoringModel
from modelyard.operators.evaluation import score_models
from modelyard.operators.newton import Settings
from modelyard.operators.requests import score_requests, failed_requests
from modelyard.operators.splits import (
    TEST,
    TRAIN,
    Holdout,
    get_train_test_rows,
    hash_split,
)
from modelyard.operators.training import TrainingSpec, train_classifier
from modelyard.plans.feature_jobs import train_features
from modelyard.plans.training_jobs import log_fit, run_params
from modelyard.plans.workspace import Workspace
from modelyard.project import DEFAULT_DEGREE
from modelyard.runtime import local_table
from modelyard.sources.table import Table
from modelyard.streaming.jobs import (
    StreamJob,
    append_once,
    create_table_stream_job,
    is_committed,
)
from modelyard.tracking.registry import load_feature_model, load_scoring_model
from modelyard.tracking.runs import start_run

_DECISION_SCHEMA = (
    "generation int, run_id string, n_train bigint, n_test bigint, macro_f1 double, "
    "incumbent_run_id string, incumbent_macro_f1 double, is_promoted boolean"
)


@dataclass(frozen=True)
class RetrainingPolicy:
    """When and how to retrain.

    Each training run reads all labelled rows so far. Requiring growth by a factor of ``min_growth``
    between runs keeps the total work linear in the data size, regardless of the number of batches.
    """

    min_test_rows: int = 100
    min_growth: float = 1.25
    degree: int = DEFAULT_DEGREE
    settings: Settings = Settings()
    holdout: Holdout = Holdout()

    def reason_to_wait(self, split_sizes: Counter, last_n_train: int) -> str | None:
        if split_sizes[TEST] < max(1, self.min_test_rows):
            return "too_few_test_rows"
        has_grown = split_sizes[TRAIN] >= max(1, self.min_growth * last_n_train)
        return None if has_grown else "too_little_growth"


def get_deployments_table(workspace: Workspace) -> Table:
    """Return the table of retraining runs, with both models' scores and the promotion decision."""
    return workspace.table("deployments")


def get_deployed_run_id(workspace: Workspace, initial_run_id: str) -> str:
    """Return the run ID of the currently deployed classifier."""
    return (
        get_deployments_table(workspace)
        .latest()
        .progress.get("deployed_run_id", initial_run_id)
    )


def continuous_retraining(
    workspace: Workspace,
    rows: DataFrame,
    initial_run_id: str,
    policy: RetrainingPolicy = RetrainingPolicy(),
) -> StreamJob:
    """Retrain as labelled rows accumulate, and deploy any model that outperforms the incumbent.

    Both models are evaluated on the holdout set. Split assignment is deterministic, so a model
    trained by this job is never tested on its own training rows. A batch that doesn't trigger
    training is committed to ``labelled_rows`` with the reason in the ``waiting`` progress field.
    """
    project = workspace.project
    deployments = get_deployments_table(workspace)
    examples = workspace.table("labelled_rows")
    split_expr = hash_split(
        [project.key], policy.holdout.test_share, policy.holdout.seed
    )
    selected_cols = map(column, (project.key, project.label, *project.inputs))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        split_sizes = Counter(examples.latest().progress.get("sizes"))
        last_n_train = deployments.latest().progress.get("n_train", 0)
        if not is_committed(examples, batch_id):
            split_sizes.update(dict(batch_df.groupBy("split").count().collect()))
            wait_reason = policy.reason_to_wait(split_sizes, last_n_train)
            examples.append_merging(
                batch_df,
                batch_id=batch_id,
                sizes=dict(split_sizes),
                waiting=wait_reason,
            )
        if not (
            is_committed(deployments, batch_id)
            or policy.reason_to_wait(split_sizes, last_n_train)
        ):
            incumbent_run_id = get_deployed_run_id(workspace, initial_run_id)
            decision = _train_and_evaluate_challenger(
                workspace, examples.read(), incumbent_run_id, policy
            )
            decision["generation"] = deployments.latest().version + 1
            deployments.append(
                local_table(workspace.spark, [decision], _DECISION_SCHEMA),
                batch_id=batch_id,
                n_train=decision["n_train"],
                deployed_run_id=(
                    decision["run_id"] if decision["is_promoted"] else incumbent_run_id
                ),
            )

    labelled_df = project.labelled(rows).select(
        *selected_cols, split_expr.alias("split")
    )
    return create_table_stream_job(labelled_df, examples, "append", process_batch)


def swapping_scoring(
    workspace: Workspace, requests: DataFrame, initial_run_id: str
) -> StreamJob:
    """Score each batch with the currently deployed model, recording its run in ``model_run_id``."""
    predictions = workspace.table("answers")
    failures = workspace.table("failed_requests")
    load_model = lru_cache(maxsize=1)(partial(load_scoring_model, workspace.runs))

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_id = get_deployed_run_id(workspace, initial_run_id)
        scored_df = score_requests(
            batch_df.select("request_id", "input_data"), load_model(run_id)
        )
        append_once(
            predictions, scored_df.withColumn("model_run_id", F.lit(run_id)), batch_id
        )
        append_once(
            failures, failed_requests(batch_df, len(workspace.project.inputs)), batch_id
        )

    return create_table_stream_job(requests, predictions, "append", score_batch)


def get_deployment_history(workspace: Workspace, initial_run_id: str) -> DataFrame:
    """Return the initial model (generation 0) and each retrained model, with the traffic served."""
    initial_deployment = {
        "generation": 0,
        "run_id": initial_run_id,
        "is_promoted": True,
    }
    models_df = local_table(workspace.spark, [initial_deployment], _DECISION_SCHEMA)
    if get_deployments_table(workspace).exists():
        models_df = models_df.union(get_deployments_table(workspace).read())
    traffic_df = (
        workspace.table("answers")
        .read()
        .groupBy(F.col("model_run_id").alias("run_id"))
        .agg(
            F.expr("count_if(position = 0) AS n_requests"),
            F.expr("count(*) AS n_answers"),
        )
    )
    return models_df.join(traffic_df, "run_id", "left").fillna(
        0, ["n_requests", "n_answers"]
    )


def _train_and_evaluate_challenger(
    workspace: Workspace,
    examples_df: DataFrame,
    incumbent_run_id: str,
    policy: RetrainingPolicy,
) -> dict:
    project, store = workspace.project, workspace.runs
    train_df, test_df = get_train_test_rows(examples_df)
    feature_run_id = train_features(workspace, degree=policy.degree, rows=train_df)
    spec = TrainingSpec(load_feature_model(store, feature_run_id), policy.settings)
    with start_run(
        store, project.classifier_experiment, run_params(policy.settings)
    ) as run:
        fit = train_classifier(train_df, project.inputs, project.label, spec)
        run.save_classifier(fit.classifier, feature_run_id)
        models = [
            ScoringModel(spec.features, fit.classifier),
            load_scoring_model(store, incumbent_run_id),
        ]
        challenger_scores, incumbent_scores = score_models(
            test_df, models, project.label
        )
        log_fit(run, fit, f1_score=challenger_scores.macro_f1)
    return {
        "run_id": run.run_id,
        "n_train": sum(fit.class_rows),
        "n_test": challenger_scores.n_rows,
        "macro_f1": challenger_scores.macro_f1,
        "incumbent_run_id": incumbent_run_id,
        "incumbent_macro_f1": incumbent_scores.macro_f1,
        "is_promoted": challenger_scores.macro_f1 > incumbent_scores.macro_f1,
    }
