"""Monthly training and weekly scoring with the stored models.

Training: training set for D -> preparation fitted on all of it -> seeded
stratified 80/20 split -> undersampling to 0.4 -> SMOTE -> forest -> model saved under its name -> holdout metrics -> registry row appended (only
after the model is saved, so a registry row always points to a complete
model).  Intermediate tables are checkpointed to the shared checkpoint
folder, which cuts the lineage so a lost executor recomputes from there.
"""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa import config
from propensa.config import SAMPLE, as_date
from propensa.operators import explanation, forest, lineage, preprocess, sampling, smote
from propensa.operators import registry as reg
from propensa.plans import evaluation
from propensa.plans import features as feature_jobs
from propensa.plans import predictions as prediction_jobs
from propensa.sources import store, tables

HOLDOUT_COLUMNS = ("training_date", "tn", "fp", "fn", "tp", "precision", "recall", "f1_score", "roc_auc")
REGISTRY_COLUMNS = ("training_date", "model", "f1_score", "precision", "recall", "roc_auc")


@dataclass
class Prepared:
    """Everything up to the balanced training rows of one anchor."""

    anchor: dt.date
    split: DataFrame  # training set + split column
    prep: preprocess.Preparation  # fitted on the whole training set
    balanced: list[DataFrame]  # user_id, label, features, synthetic; one for each group of trees


def split_rows(rows: DataFrame) -> DataFrame:
    """The seeded 80/20 split of a training set, checkpointed."""
    return lineage.cut(
        sampling.stratified_split(lineage.cut(rows), "label", "user_id", config.TEST_FRACTION, config.SPLIT_SEED)
    )


def split_training_set(spark: SparkSession, tables_dir: str, anchor: dt.date) -> DataFrame:
    return split_rows(feature_jobs.training_set(spark, tables_dir, anchor))


def prepare(spark: SparkSession, tables_dir: str, anchor: dt.date) -> Prepared:
    return prepare_rows(feature_jobs.training_set(spark, tables_dir, anchor), anchor)


def balance(assembled: DataFrame, units: list[float]) -> list[DataFrame]:
    """Fewer negative rows, then synthetic positive ones, from (user_id, label,
    features).  More than ``FOREST_ROWS`` rows are dealt to several parts that
    share each label evenly, for a group of trees each."""
    reduced = lineage.cut(
        sampling.undersample(assembled, "label", "user_id", config.UNDERSAMPLE_RATIO, config.SPLIT_SEED)
    )
    parts = [reduced]
    if (groups := math.ceil(reduced.count() / config.FOREST_ROWS)) > 1:
        dealt = sampling.ranked(reduced, "label", "user_id", config.SPLIT_SEED, "group")
        dealt = lineage.cut(dealt.withColumn("group", F.col("_rank") % groups).drop("_draw", "_rank"))
        parts = [dealt.where(F.col("group") == g).drop("group") for g in range(groups)]
    return [lineage.cut(smote.smote(part, config.SMOTE_NEIGHBORS, config.SPLIT_SEED, units)) for part in parts]


def prepare_rows(rows: DataFrame, anchor: dt.date) -> Prepared:
    """Fit the preparation on all rows, split them and balance the training part."""
    split = split_rows(rows)
    prep = preprocess.fit(split)
    balanced = balance(prep.transform(split.where(F.col("split") == "train"), "user_id", "label"), prep.units())
    return Prepared(anchor, split, prep, balanced)


def holdout(model, split: DataFrame) -> DataFrame:
    """Test rows with the model's probability and the class at > 0.5."""
    test = split.where(F.col("split") == "test")
    scored = forest.probability(model, test, "user_id", "label")
    return scored.withColumn(
        "predicted_class",
        F.when(F.col("proba") > F.lit(config.HOLDOUT_THRESHOLD), F.lit(1)).otherwise(F.lit(0)).cast("bigint"),
    ).select("user_id", "label", "proba", "predicted_class")


def holdout_summary(rows: DataFrame, anchor: dt.date) -> DataFrame:
    """Confusion counts, rates and exact AUC of the holdout rows."""
    pairs = rows.select(
        F.lit("holdout").alias("model"),
        F.lit(anchor).alias("predicted_week"),
        F.col("proba").alias("predicted_value"),
        F.col("label").alias("true_value"),
    )
    # The holdout rule is strict (> 0.5): ">= the next double above 0.5".
    summary = evaluation.summarize(pairs, threshold=math.nextafter(config.HOLDOUT_THRESHOLD, math.inf))
    return summary.select(
        F.lit(anchor).alias("training_date"), "tn", "fp", "fn", "tp", "precision", "recall", "f1_score", "roc_auc"
    )


def train(
    spark: SparkSession,
    tables_dir: str,
    anchor: dt.date,
    target: store.Store,
    name: str | None = None,
    register: bool = True,
    run_id: str | None = None,
) -> DataFrame:
    """One training run; returns its registry row."""
    return train_rows(
        spark, feature_jobs.training_set(spark, tables_dir, anchor), anchor, target, name, register, run_id
    )


def train_rows(
    spark: SparkSession,
    rows: DataFrame,
    anchor: dt.date,
    target: store.Store,
    name: str | None = None,
    register: bool = True,
    run_id: str | None = None,
) -> DataFrame:
    """Train on a training-set DataFrame: fit, save, measure, register.  A retry
    with the same ``run_id`` registers no second row."""
    name = name or config.model_name(anchor)
    run = prepare_rows(rows, anchor)
    model = forest.assemble(run.prep, forest.fit_groups(run.balanced))
    path = target.new_model_path(name)
    forest.save(model, path)
    run.prep.to_frame(spark).write.parquet(target.preparation_path(path))
    metrics = holdout_summary(holdout(forest.load(path), run.split), anchor).first()
    row = spark.createDataFrame(
        [(anchor.isoformat(), name, metrics["f1_score"], metrics["precision"], metrics["recall"], metrics["roc_auc"])],
        tables.REGISTRY,
    )
    if register:
        target.append_registry(row, run_id)
    return row.select(
        F.to_date("training_date").alias("training_date"),
        F.col("file_name_in_bucket").alias("model"),
        "f1_score",
        "precision",
        "recall",
        F.col("roc_acu").alias("roc_auc"),
    )


def ensure_model(spark: SparkSession, tables_dir: str, target: store.Store, name: str, trained: dt.date):
    """Load a stored model by name; a missing one is trained first only where
    the store says so."""
    if target.model_path(spark, name) is None:
        if not target.train_missing:
            raise LookupError(f"{name} is registered, but no complete model of this name is stored in {target.models}")
        train(spark, tables_dir, trained, target, name=name, register=False)
    return forest.load(target.model_path(spark, name))


def enough_to_train(rows: DataFrame) -> bool:
    """Whether the training part of ``rows`` will have two rows of either label."""
    counts = sampling.class_counts(rows, "label")
    test = sampling.stratified_quota(counts, config.TEST_FRACTION)
    return all(counts.get(c, 0) - test.get(c, 0) >= 2 for c in (0, 1))


def chosen_model(spark: SparkSession, target: store.Store, week: dt.date) -> tuple[str, dt.date]:
    chosen = reg.model_for(target.registry(spark), week)
    if chosen is None:
        raise LookupError(f"no registered model was trained before {week.isoformat()}")
    return chosen


# ---------------------------------------------------------------- jobs


def _training_rows(spark: SparkSession, tables_dir: str, training_date) -> DataFrame:
    """Training set of D, written out because it is read twice: to fit or
    count, and for the result."""
    return lineage.cut(feature_jobs.training_set(spark, tables_dir, as_date(training_date)))


def fit_preprocessor(
    spark: SparkSession, tables_dir: str, training_date=SAMPLE.training_date, target: store.Store | None = None
) -> DataFrame:
    """Slot table of the preparation fitted on every training row of D, stored
    under the name of D's model."""
    target = target or store.run_store(spark, tables_dir, "fit_preprocessor")
    path = store.new_attempt(target.preparations(config.model_name(as_date(training_date))))
    preprocess.fit(_training_rows(spark, tables_dir, training_date)).to_frame(spark).write.parquet(path)
    return spark.read.parquet(path)


def standard_scale(spark: SparkSession, tables_dir: str, training_date=SAMPLE.training_date) -> DataFrame:
    """The three counts standardised with population deviation."""
    rows = _training_rows(spark, tables_dir, training_date)
    return rows.select("user_id", *preprocess.fit(rows).scaled())


def one_hot_user_type(spark: SparkSession, tables_dir: str, training_date=SAMPLE.training_date) -> DataFrame:
    """Indicator columns of the observed user-type codes."""
    rows = _training_rows(spark, tables_dir, training_date)
    return rows.select("user_id", *preprocess.fit(rows).one_hot())


def assemble_features(spark: SparkSession, tables_dir: str, training_date=SAMPLE.training_date) -> DataFrame:
    """Model input vector of every training row, next to key and label."""
    rows = _training_rows(spark, tables_dir, training_date)
    return preprocess.fit(rows).transform(rows, "user_id", "label")


def preprocess_scoring(
    spark: SparkSession, tables_dir: str, week=SAMPLE.week, training_date=SAMPLE.training_date, target: store.Store | None = None
) -> DataFrame:
    """Scoring vectors prepared with the statistics stored at training time;
    they are fitted first if none are stored yet."""
    target = target or store.run_store(spark, tables_dir, "preprocess_scoring")
    path = store.latest_attempt(spark, target.preparations(config.model_name(as_date(training_date))))
    slots = spark.read.parquet(path) if path else fit_preprocessor(spark, tables_dir, training_date, target)
    batch = feature_jobs.scoring_features(spark, tables_dir, as_date(week))
    return preprocess.from_frame(slots).transform(batch, "user_id")


def preprocess_scoring_refit(spark: SparkSession, tables_dir: str, week=SAMPLE.week) -> DataFrame:
    """Scoring vectors with scaling and categories refitted on the batch."""
    batch = feature_jobs.scoring_features(spark, tables_dir, as_date(week))
    return preprocess.fit(batch).transform(batch, "user_id")


def stratified_split(spark: SparkSession, tables_dir: str, training_date=SAMPLE.training_date) -> DataFrame:
    """Seeded 80/20 split with exact class quotas."""
    rows = _training_rows(spark, tables_dir, training_date)
    return sampling.stratified_split(rows, "label", "user_id", config.TEST_FRACTION, config.SPLIT_SEED).select(
        "user_id", "label", "split"
    )


def undersample(spark: SparkSession, tables_dir: str, training_date=SAMPLE.training_date) -> DataFrame:
    """Every positive row and floor(n1 / 0.4) seeded negatives."""
    rows = _training_rows(spark, tables_dir, training_date).select("user_id", "label")
    return sampling.undersample(rows, "label", "user_id", config.UNDERSAMPLE_RATIO, config.SPLIT_SEED)


def minority_neighbors(spark: SparkSession, tables_dir: str, training_date=SAMPLE.training_date) -> DataFrame:
    """The k = min(5, m - 1) nearest positive rows of every positive row."""
    rows = _training_rows(spark, tables_dir, training_date)
    prep = preprocess.fit(rows)
    positive = lineage.cut(prep.transform(rows.where("label = 1"), "user_id"))
    k = smote.neighbor_count(positive.count(), config.SMOTE_NEIGHBORS)
    return smote.minority_neighbors(positive, k, prep.units())


def smote_rows(spark: SparkSession, tables_dir: str, training_date=SAMPLE.training_date) -> DataFrame:
    """The training rows balanced with synthetic positive rows."""
    rows = _training_rows(spark, tables_dir, training_date)
    prep = preprocess.fit(rows)
    assembled = lineage.cut(prep.transform(rows, "user_id", "label"))
    return smote.smote(assembled, config.SMOTE_NEIGHBORS, config.SPLIT_SEED, prep.units())


def fit_forest(spark: SparkSession, tables_dir: str, training_date=SAMPLE.training_date) -> DataFrame:
    """Fit the forest on the balanced training rows of D; returns the
    importance of every model input slot."""
    run = prepare(spark, tables_dir, as_date(training_date))
    return forest.importances(forest.fit_groups(run.balanced), run.prep, spark)


def train_model(
    spark: SparkSession,
    tables_dir: str,
    training_date=SAMPLE.training_date,
    target: store.Store | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Monthly training run; returns the registry row it appended."""
    target = target or store.run_store(spark, tables_dir, "train_model")
    return train(spark, tables_dir, as_date(training_date), target, run_id=run_id)


def predict_class(
    spark: SparkSession, tables_dir: str, training_date=SAMPLE.training_date, target: store.Store | None = None
) -> DataFrame:
    """Holdout rows of D with the model's probability and class (> 0.5)."""
    anchor = as_date(training_date)
    target = target or store.run_store(spark, tables_dir, "predict_class")
    model = ensure_model(spark, tables_dir, target, config.model_name(anchor), anchor)
    return holdout(model, split_training_set(spark, tables_dir, anchor))


def holdout_metrics(
    spark: SparkSession, tables_dir: str, training_date=SAMPLE.training_date, target: store.Store | None = None
) -> DataFrame:
    """Quality of the model of D on its untouched test split."""
    anchor = as_date(training_date)
    return holdout_summary(predict_class(spark, tables_dir, anchor, target), anchor).select(*HOLDOUT_COLUMNS)


def predict_proba(
    spark: SparkSession, tables_dir: str, week=SAMPLE.week, target: store.Store | None = None
) -> DataFrame:
    """Probability for every user scored at ``week`` from the model a run on
    ``week`` uses, loaded by name with the preparation saved inside it."""
    week = as_date(week)
    target = target or store.run_store(spark, tables_dir, "predict_proba")
    name, trained = chosen_model(spark, target, week)
    model = ensure_model(spark, tables_dir, target, name, trained)
    return forest.probability(model, feature_jobs.scoring_features(spark, tables_dir, week), "user_id")


def explain_scores(
    spark: SparkSession, tables_dir: str, week=SAMPLE.week, target: store.Store | None = None
) -> DataFrame:
    """The rows of :func:`predict_proba` with what each feature added to or took
    from the probability."""
    week = as_date(week)
    target = target or store.run_store(spark, tables_dir, "explain_scores")
    name, trained = chosen_model(spark, target, week)
    model = ensure_model(spark, tables_dir, target, name, trained)
    path = target.model_path(spark, name)
    slots = [s[1] for s in preprocess.from_frame(spark.read.parquet(target.preparation_path(path))).slots()]
    features = [c for c in slots if c != config.CATEGORICAL_FEATURE]
    explained = explanation.explained(
        model, explanation.saved_trees(spark, path), feature_jobs.scoring_features(spark, tables_dir, week), slots
    )
    kinds = [*features[: len(config.SCALED_FEATURES)], config.CATEGORICAL_FEATURE, *features[len(config.SCALED_FEATURES) :]]
    return explained.select("user_id", "proba", "base", *kinds)


def score_users(
    spark: SparkSession, tables_dir: str, week=SAMPLE.week, target: store.Store | None = None
) -> DataFrame:
    """Weekly scoring merged into the stored predictions as a new snapshot.

    The features come from stored daily user states, so that a run reads only
    the days with new or corrected sessions."""
    week = as_date(week)
    target = target or store.run_store(spark, tables_dir, "score_users")
    name, trained = chosen_model(spark, target, week)
    model = ensure_model(spark, tables_dir, target, name, trained)
    batch = feature_jobs.refreshed_scoring_features(spark, tables_dir, week, target)
    scores = forest.probability(model, batch, "user_id").select(
        "user_id", "proba", F.lit(name).alias("model"), F.lit(week.isoformat()).alias("predicted_week")
    )
    _, snapshot = prediction_jobs.merge_scores(spark, target, scores, week)
    return snapshot


def monthly_anchors(first: dt.date, last: dt.date) -> list[dt.date]:
    """First Monday of every month in [first, last]: the training schedule."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        d = dt.date(y, m, 1)
        d += dt.timedelta(days=(0 - d.weekday()) % 7)
        if first <= d <= last:
            out.append(d)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def retrain_backfill(
    spark: SparkSession,
    tables_dir: str,
    first=SAMPLE.span_start,
    last=SAMPLE.span_end,
    target: store.Store | None = None,
    parallel: int = 4,
) -> DataFrame:
    """Retrain and register a model for every monthly anchor of the span.

    The training sets of all anchors come from one pass over the sessions.
    One small fit leaves most executors idle, so up to ``parallel`` fits run at
    once.  Registry rows are appended afterwards in anchor order, each after
    its model was saved.  Returns a row for every anchor: its registry row and
    ``status``, "trained" or "too few rows" where the training part has fewer
    than two converters or nobody else.
    """
    target = target or store.run_store(spark, tables_dir, "retrain_backfill")
    anchors = monthly_anchors(as_date(first), as_date(last))
    sets = lineage.cut(feature_jobs.training_sets(spark, tables_dir, anchors))

    def fit_one(anchor: dt.date) -> DataFrame | None:
        rows = sets.where(F.col("query_date") == F.lit(anchor))
        counts = sampling.class_counts(rows, "label")
        test = sampling.stratified_quota(counts, config.TEST_FRACTION)
        if counts.get(1, 0) - test.get(1, 0) < 2 or counts.get(0, 0) - test.get(0, 0) < 1:
            return None
        return train_rows(spark, rows, anchor, target, register=False)

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(anchors)))) as pool:
        fitted = list(pool.map(fit_one, anchors))
    out = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in (*REGISTRY_TYPES, ("status", "string"))))
    for anchor, row in zip(anchors, fitted, strict=True):
        if row is None:
            out = out.unionByName(
                spark.createDataFrame([(anchor, "too few rows")], "training_date date, status string"), allowMissingColumns=True
            )
        else:
            target.append_registry(as_registry_row(row))
            out = out.unionByName(row.withColumn("status", F.lit("trained")))
    return out


REGISTRY_TYPES = (
    ("training_date", "date"), ("model", "string"), ("f1_score", "double"),
    ("precision", "double"), ("recall", "double"), ("roc_auc", "double"),
)


def as_registry_row(row: DataFrame) -> DataFrame:
    """A training result in the stored registry layout."""
    return row.select(
        F.date_format("training_date", "yyyy-MM-dd").alias("training_date"),
        F.col("model").alias("file_name_in_bucket"),
        "f1_score",
        "precision",
        "recall",
        F.col("roc_auc").alias("roc_acu"),
    )
