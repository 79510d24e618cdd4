"""Tests that compare training queries with exact reference solutions on the same tables."""

import math
import shutil
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from modelyard.flowers import DEPLOYED_CLASSIFIER_RUN, DEPLOYED_FEATURE_RUN
from modelyard.operators.newton import Settings, search_batch
from modelyard.queries import jobs, splits, training
from modelyard.queries.datasets import JSON_VECTOR_SCAN_SQL
from tests import brute_force
from tests.brute_force import INPUTS, Problem, standardize_inputs
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def usable(tables):
    return brute_force.usable(brute_force.read(tables, "specimens"))


@pytest.fixture(scope="module")
def labelled(usable):
    return brute_force.labelled(usable)


@pytest.fixture(scope="module")
def deployed_z(tables):
    feature_model = (
        brute_force.read(tables, "feature_models")
        .set_index("run_id")
        .loc[DEPLOYED_FEATURE_RUN]
    )
    return lambda df: brute_force.scale_values(
        df[INPUTS], feature_model.means, feature_model.stds
    )


@pytest.fixture(scope="module")
def split(spark, tables, labelled):
    return get_train_test_sets(
        join_specimens(splits.stratified_split(spark, tables), labelled)
    )


def join_specimens(result_df, specimens_df: pd.DataFrame) -> pd.DataFrame:
    """Join a query result to its input specimens, asserting exactly one row per specimen."""
    df = result_df.toPandas()
    joined_df = df.merge(
        specimens_df, on=["specimen_id", "class"], validate="one_to_one"
    )
    assert len(joined_df) == len(df) == len(specimens_df)
    return joined_df


def get_train_test_sets(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    train = df[df.split == "train"]
    test = df[df.split == "test"]
    assert Counter(test["class"]) == brute_force.allocate_test_counts(
        [*train["class"], *test["class"]]
    )
    return train, test


def accuracy(df: pd.DataFrame) -> float:
    return (df.prediction == df["class"]).mean()


def assert_near_optimal(
    model: pd.DataFrame, problem: Problem, objective_col: str = "objective"
) -> None:
    model = model.sort_values("class")
    assert dict(zip(model["class"], model.n_rows)) == Counter(problem.labels)
    objective = problem.objective(model.intercept, model.weights)
    np.testing.assert_allclose(model[objective_col], objective, atol=1e-12)
    assert objective <= 1.005 * problem.solve().minimum + 1e-9


def assert_macro_f1_matches(result_df: pd.DataFrame, test: pd.DataFrame) -> None:
    expected = brute_force.macro_f1(test["class"], test.prediction)
    np.testing.assert_allclose(result_df.macro_f1, expected)


def test_classifier_fit(spark, tables, labelled):
    model = training.classifier_fit(spark, tables).toPandas()
    assert_near_optimal(
        model, Problem(standardize_inputs(labelled, labelled), labelled["class"])
    )
    assert (np.stack(model.weights) == 0).any()


def test_regularization_path(spark, tables, labelled, deployed_z):
    path = training.regularization_path(spark, tables).toPandas()
    for c, model in path.groupby("param_c"):
        assert_near_optimal(
            model, Problem(deployed_z(labelled), labelled["class"], c=c)
        )
    assert list(path.n_nonzero) == list(map(np.count_nonzero, path.weights))
    nonzero_counts = path.groupby("param_c").n_nonzero.sum()
    assert (
        list(nonzero_counts.index) == [0.001, 0.01, 0.1, 1.0]
        and nonzero_counts.is_monotonic_increasing
    )


def test_site_classifiers(spark, tables, labelled, deployed_z):
    models = (
        training.site_classifiers(spark, tables)
        .toPandas()
        .groupby("site_id", dropna=False)
    )
    sites = labelled.groupby("site_id", dropna=False)
    for (_, model), (_, site_df) in zip(models, sites, strict=True):
        assert_near_optimal(model, Problem(deployed_z(site_df), site_df["class"]))


def test_warm_start_retrain(spark, tables, labelled, deployed_z):
    model = training.warm_start_retrain(spark, tables).toPandas()
    saved_models = brute_force.read(tables, "classifier_models").set_index("run_id")
    deployed_model = saved_models.loc[DEPLOYED_CLASSIFIER_RUN]
    train = labelled[labelled["class"].isin(deployed_model.classes)]
    problem = Problem(deployed_z(train), train["class"])
    assert_near_optimal(model, problem, "final_objective")
    order = np.argsort(deployed_model.classes)
    run = model.iloc[0]
    start_objective = problem.objective(
        deployed_model.intercepts[order], deployed_model.weights[order]
    )
    assert run.history[0] == run.start_objective == pytest.approx(start_objective)
    assert run.history[run.n_iter] == run.final_objective == min(run.history)


@pytest.mark.filterwarnings("error::modelyard.errors.ConvergenceWarning")
def test_training_converges_with_sentinel_values_in_three_classes(
    spark, data_folder, tmp_path, deployed_z
):
    source_dir = data_folder / "sf0.001"
    for name in ("feature_models", "classifier_models"):
        shutil.copy(source_dir / f"{name}.parquet", tmp_path)
    df = brute_force.labelled(brute_force.read(source_dir, "specimens")).copy()
    site = df.site_id.mode()[0]
    top_classes = df["class"].value_counts().index[:3]
    # Deliberately inject sentinel values to create extreme outliers.
    outliers = (
        df[(df.site_id == site) & df["class"].isin(top_classes)]
        .groupby("class")
        .head(2)
    )
    df.loc[outliers.index[:5], INPUTS] = 999_999_999
    schema = pq.read_schema(source_dir / "specimens.parquet")
    pq.write_table(pa.Table.from_pandas(df, schema), tmp_path / "specimens.parquet")
    warm_model = (
        training.warm_start_retrain(spark, str(tmp_path)).sort("class").toPandas()
    )
    site_models = (
        training.site_classifiers(spark, str(tmp_path)).sort("class").toPandas()
    )
    for model, train in (
        (
            warm_model.assign(objective=warm_model.final_objective),
            df[df["class"].isin(warm_model["class"])],
        ),
        (site_models[site_models.site_id == site], df[df.site_id == site]),
    ):
        problem = Problem(deployed_z(train), train["class"])
        linear_objective = search_batch(
            problem.z, 1, problem.codes, Settings()
        ).history[-1]
        objective = problem.objective(model.intercept, model.weights)
        assert (
            objective == pytest.approx(model.objective.iloc[0])
            and objective <= 1.01 * linear_objective
        )


def test_degree_search(spark, tables, labelled, split):
    trials, (train, test) = training.degree_search(spark, tables).toPandas(), split
    assert list(trials.n_features) == [4, 14, 34, 69]
    assert list(trials.index[trials.is_best]) == [trials.macro_f1.idxmax()]
    for trial in trials.itertuples():
        reference = Problem(
            standardize_inputs(train, labelled), train["class"], trial.degree
        ).solve()
        expected = reference.accuracy(standardize_inputs(test, labelled), test["class"])
        assert (trial.n_train, trial.n_test) == (len(train), len(test))
        assert trial.accuracy == pytest.approx(expected, abs=0.005)


def test_cross_validation(spark, tables, labelled, deployed_z):
    df = join_specimens(training.cross_validation(spark, tables), labelled)
    sizes = pd.crosstab(df["class"], df.fold)
    assert (
        list(sizes.columns) == [0, 1, 2, 3]
        and np.ptp(sizes.to_numpy(), axis=1).max() <= 1
    )
    for fold, held_out in df.groupby("fold"):
        train = df[df.fold != fold]
        reference = Problem(deployed_z(train), train["class"]).solve()
        expected = reference.accuracy(deployed_z(held_out), held_out["class"])
        assert accuracy(held_out) == pytest.approx(expected, abs=0.005)
        assert_macro_f1_matches(held_out, held_out)


def test_leak_free_training(spark, tables, labelled):
    df = join_specimens(training.leak_free_training(spark, tables), labelled)
    train, test = get_train_test_sets(df)
    np.testing.assert_allclose(
        np.stack(df.scaled_features), standardize_inputs(df, train), atol=1e-9
    )
    reference = Problem(standardize_inputs(train, train), train["class"]).solve()
    expected = reference.accuracy(standardize_inputs(test, train), test["class"])
    assert accuracy(test) == pytest.approx(expected, abs=0.005)


def test_retrain_and_score_job(spark, tables, usable):
    df = join_specimens(jobs.retrain_and_score_job(spark, tables), usable)
    assert (df.split == "unlabelled").equals(df["class"].isna())
    train, test = get_train_test_sets(df)
    reference = Problem(standardize_inputs(train, usable), train["class"]).solve()
    expected = reference.accuracy(standardize_inputs(test, usable), test["class"])
    assert accuracy(test) == pytest.approx(expected, abs=0.005)
    assert df.prediction.isin(train["class"]).all()
    assert_macro_f1_matches(df, test)


def test_train_classifier_job(spark, tables):
    scores = jobs.train_classifier_job(spark, tables).toPandas().set_index("class")
    features_df = (
        run_sql(JSON_VECTOR_SCAN_SQL, tables)
        .select(["class", "features"])
        .to_pandas()
        .dropna()
    )
    features_df = features_df[
        [len(x) == 34 and np.isfinite(x).all() for x in features_df.features]
    ]
    assert (scores.n_train + scores.n_test).to_dict() == Counter(features_df["class"])
    assert Counter(scores.n_test.to_dict()) == brute_force.allocate_test_counts(
        features_df["class"]
    )
    n_test = scores.n_test.sum()
    assert scores.n_predicted.sum() == n_test
    f1 = 2 * scores.n_correct / (scores.n_test + scores.n_predicted)
    np.testing.assert_allclose(scores.f1, f1)
    np.testing.assert_allclose(scores.macro_f1, f1.mean())
    test = features_df.sample(n_test, random_state=0)
    train = features_df.drop(test.index)
    reference = Problem(np.stack(train.features), train["class"], degree=1).solve()
    expected = reference.accuracy(np.stack(test.features), test["class"])
    assert scores.n_correct.sum() / n_test >= expected - 1 / math.sqrt(n_test)


def test_quarterly_backtest(spark, tables, labelled):
    results = training.quarterly_backtest(spark, tables).toPandas()
    assert sorted(map(str, set(results.cutoff))) == [
        "2024-04-01",
        "2024-07-01",
        "2024-10-01",
    ]
    for cutoff, scores in results.set_index("class").groupby("cutoff"):
        start = pd.Timestamp(cutoff)
        train = labelled[labelled.loaded_at < start]
        test = labelled[
            labelled.loaded_at.between(start, start + pd.DateOffset(months=3), "left")
        ]
        assert Counter(scores.n_train.to_dict()) == Counter(train["class"])
        assert Counter(scores.n_test.to_dict()) == Counter(test["class"])
        assert scores.n_predicted.sum() == len(test)
        reference = Problem(standardize_inputs(train, train), train["class"]).solve()
        expected = reference.accuracy(standardize_inputs(test, train), test["class"])
        assert scores.n_correct.sum() / len(test) == pytest.approx(expected, abs=0.005)
        f1 = 2 * scores.n_correct / (scores.n_test + scores.n_predicted)
        np.testing.assert_allclose(scores.macro_f1, f1.mean())


def test_site_classifier_gain(spark, tables, split, deployed_z):
    gains = training.site_classifier_gain(spark, tables).toPandas().set_index("site_id")
    train, test = split
    assert gains.n_test.sum() == len(test)
    shared_model = Problem(deployed_z(train), train["class"]).solve()
    for site in gains.n_test[gains.index.notna()].nlargest(3).index:
        site_train = train[train.site_id == site]
        site_test = test[test.site_id == site]
        site_model = Problem(deployed_z(site_train), site_train["class"]).solve()
        held_out = (deployed_z(site_test), site_test["class"])
        assert gains.own_accuracy[site] == pytest.approx(
            site_model.accuracy(*held_out), abs=0.01
        )
        assert gains.shared_accuracy[site] == pytest.approx(
            shared_model.accuracy(*held_out), abs=0.01
        )
