"""Model jobs: quality floors, determinism and agreement with small exact fits."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from caresight.operators import evaluation as ev
from caresight.plans import features, models


def auc_of(df):
    return ev.roc_auc(df).first()["auc"]


def test_hospital_prediction_quality(spark, sf_dir):
    pred = models.hospital_prediction(spark, sf_dir)
    assert pred.columns == ["encounter_id", "patient_id", "label", "risk", "prediction"]
    rows = pred.collect()
    assert rows and all(0.0 <= r.risk <= 1.0 for r in rows)
    assert all(r.prediction == int(r.risk > 0.5) for r in rows)
    assert len({r.encounter_id for r in rows}) == len(rows)
    assert auc_of(pred) >= 0.60


def test_held_out_patients_never_train(spark, sf_dir):
    from caresight.plans.readmission import split_by_key

    pred = models.hospital_prediction(spark, sf_dir)
    split = split_by_key(spark, sf_dir)
    leaked = pred.join(split, "patient_id").where("is_train").count()
    assert leaked == 0


def test_readmission_train_score_evaluate(spark, sf_dir):
    fit = models.readmission_train(spark, sf_dir).first()
    assert fit.n_train > 0 and fit.n_features > 0 and fit.train_auc >= 0.6
    scores = models.readmission_batch_score(spark, sf_dir)
    assert scores.columns == ["encounter_id", "facility_id", "discharge_month", "risk", "prediction"]
    assert scores.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    metrics = {r.metric: r.value for r in models.readmission_evaluate(spark, sf_dir).collect()}
    assert set(metrics) == {"n", "positives", "auc", "accuracy", "precision", "recall", "brier"}
    assert metrics["auc"] >= 0.6


def test_decision_tree_is_readable_and_useful(spark, sf_dir):
    tree = models.train_decision_tree(spark, sf_dir)
    leaves = tree.groupBy("leaf").agg(F.countDistinct("risk").alias("risks")).collect()
    assert len(leaves) <= 32
    assert all(r.risks == 1 for r in leaves)
    assert auc_of(tree) >= 0.58


def test_tree_ensemble_is_repeatable(spark, sf_dir):
    first = {r.encounter_id: r.risk for r in models.train_tree_ensemble(spark, sf_dir).collect()}
    second = {r.encounter_id: r.risk for r in models.train_tree_ensemble(spark, sf_dir).collect()}
    assert first.keys() == second.keys()
    assert all(abs(first[k] - second[k]) < 1e-12 for k in first)
    ensemble = models.train_tree_ensemble(spark, sf_dir)
    assert auc_of(ensemble) >= 0.6


def newton_logistic(x, y, iters=50):
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (y - p)
        hess = (x * (p * (1 - p))[:, None]).T @ x
        beta += np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_newton_fit(spark, sf_dir):
    from caresight.functions.columns import hours_between, is_train_col, norm_text
    from caresight.operators.encounters import history, readmission_labels
    from caresight.plans.common import current

    cur = current(spark, sf_dir)
    rows = (
        readmission_labels(cur)
        .where(is_train_col("patient_id"))
        .join(history(cur).select("encounter_id", "prior_visits_365"), "encounter_id", "left")
        .select(
            hours_between("admit_time", "discharge_time").alias("a"),
            F.coalesce("prior_visits_365", F.lit(0)).cast("double").alias("b"),
            (F.coalesce(norm_text("admission_type"), F.lit("")) == "emergency").cast("double").alias("c"),
            F.col("label").cast("double").alias("y"),
        )
        .toPandas()
    )
    expected = newton_logistic(rows[["a", "b", "c"]].to_numpy(), rows["y"].to_numpy())
    got = {r.term: r.coefficient for r in models.train_logistic(spark, sf_dir).collect()}
    for term, value in zip(["intercept", "los_hours", "prior_visits_365", "is_emergency"], expected):
        assert got[term] == pytest.approx(value, rel=1e-3, abs=1e-4)


def test_length_of_stay_beats_training_median(spark, sf_dir):
    pred = models.length_of_stay_model(spark, sf_dir)
    rows = features.stay_rows(spark, sf_dir)
    median = rows.where("is_train").approxQuantile("los_hours", [0.5], 0.0)[0]
    got = pred.agg(
        F.avg(F.abs(F.col("actual_hours") - F.col("predicted_hours"))).alias("mae"),
        F.avg(F.abs(F.col("actual_hours") - F.lit(median))).alias("baseline"),
        F.min("predicted_hours").alias("lowest"),
    ).first()
    assert got.lowest >= 0
    assert got.mae < got.baseline


def test_cost_model_explains_charges(spark, sf_dir):
    pred = models.cost_model(spark, sf_dir)
    report = ev.regression_report(pred, "actual_net", "predicted_net").first()
    assert report.r2 > 0.3


def kmeans_cost(points, k, seed, iters=100):
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(iters):
        d = ((points[:, None, :] - centres[None]) ** 2).sum(-1)
        labels = d.argmin(1)
        new = np.array([points[labels == i].mean(0) if (labels == i).any() else centres[i] for i in range(k)])
        if np.allclose(new, centres):
            break
        centres = new
    d = ((points[:, None, :] - centres[None]) ** 2).sum(-1)
    return d.min(1).sum()


def test_patient_clusters_are_a_good_fixed_point(spark, sf_dir):
    clusters = models.patient_clusters(spark, sf_dir)
    profiles = models.patient_profiles(spark, sf_dir)
    pdf = profiles.join(clusters, "patient_id").toPandas()
    pts = pdf[models.PROFILE].to_numpy()
    labels = pdf["cluster"].to_numpy()
    ids = sorted(set(labels))
    means = {i: pts[labels == i].mean(0) for i in ids}
    own = np.array([((p - means[c]) ** 2).sum() for p, c in zip(pts, labels)])
    best_other = np.array([min(((p - means[i]) ** 2).sum() for i in ids) for p in pts])
    assert (own <= best_other + 1e-6).all()
    wcss = own.sum()
    reference = min(kmeans_cost(pts, models.CLUSTERS, seed) for seed in range(10))
    assert wcss <= reference * 1.05


def test_nearest_centres_and_steps_of_several_runs(spark):
    """The choice among centres grows with their number only, and one pass steps all runs like plain NumPy."""
    rng = np.random.default_rng(3)
    points, runs = rng.normal(size=(200, 3)), [rng.normal(size=(k, 3)) for k in (12, 5)]
    profiles = spark.createDataFrame(points.tolist(), ", ".join(f"{c} double" for c in models.PROFILE))
    nearest = [((points[:, None] - c) ** 2).sum(-1).argmin(1) for c in runs]
    chosen = models._nearest(runs[0].tolist())
    assert str(chosen).count("visits") <= 12
    assert [r[0] for r in profiles.select(chosen).collect()] == nearest[0].tolist()
    for centres, near, (cost, new) in zip(runs, nearest, models._next_centres(profiles, runs)):
        assert cost == pytest.approx(((points - centres[near]) ** 2).sum())
        assert new == pytest.approx(np.array([points[near == i].mean(0) if (near == i).any() else c for i, c in enumerate(centres)]))


def test_feature_importance_covers_every_input(spark, sf_dir):
    rows = models.feature_importance(spark, sf_dir).collect()
    assert {r.feature for r in rows} == set(models.DISCHARGE_NUMERIC) | set(models.MODEL_CATEGORICAL)
    assert all(r.auc_drop == pytest.approx(r.base_auc - r.replaced_auc) for r in rows)


def test_naive_bayes_risks_sum_with_prior(spark, sf_dir):
    model = {(r.label, r.feature): r.log_prob for r in models.train_naive_bayes(spark, sf_dir).collect()}
    priors = [np.exp(v) for (label, feature), v in model.items() if feature == "__prior__"]
    assert sum(priors) == pytest.approx(1.0)
    for c in (0, 1):
        slots = [np.exp(v) for (label, feature), v in model.items() if label == c and feature != "__prior__"]
        # Each encounter fills two slots, so each label's slot probabilities sum to 1.
        assert sum(slots) == pytest.approx(1.0)


def test_first_scoring_builds_rows_once_and_one_file_per_folder(spark, sf_dir, monkeypatch):
    built, paths = [], []
    rows, write = models.readmission_rows, models.write_table
    monkeypatch.setattr(models, "readmission_rows", lambda *given: built.append(1) or rows(*given))
    monkeypatch.setattr(models, "write_table", lambda df, path, **kw: paths.append(path) or write(df, path, **kw))
    monkeypatch.setattr(models, "model_name", lambda name, data_dir: f"{name}-first-scoring")
    scored = models.readmission_batch_score(spark, sf_dir)
    assert len(built) == 1 and scored.count() > 0
    folders = [os.path.dirname(f) for f in spark.read.parquet(paths[-1]).inputFiles()]
    assert len(folders) == len(set(folders))
