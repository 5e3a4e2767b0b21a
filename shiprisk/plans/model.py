"""Model jobs: encoders, splits, the random search, fitting, evaluation,
bundles and scoring of open shipments.

Every job starts from the labelled feature table, written once per job and
read back so that model fitting iterates over stored columns rather than
recomputing windows and joins.

The random search fits 50 candidates on three folds each, with 200 to 800 trees:
150 fits that Spark runs side by side, each in a task of its own.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprisk.operators import boosting as BO
from shiprisk.operators import drift as DR
from shiprisk.operators import features as FT
from shiprisk.operators import metrics as MT
from shiprisk.operators import model as MD
from shiprisk.operators import sampling as SA
from shiprisk.operators.sequence import running_totals
from shiprisk.plans.features import write_training_features
from shiprisk.session import checkpoint_dir, store, work_dir
from shiprisk.sources import tables

log = logging.getLogger(__name__)
LABEL = "disrupted"


def models_root(spark: SparkSession, data_dir: str) -> str:
    """Shared folder for the disruption models of one data folder, below the checkpoint folder."""
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rstrip('/')}/models/disruption-{key}"


# ------------------------------------------------------------------ inputs

def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(write_training_features(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.stratified_split(labelled(spark, data_dir), LABEL)


def _prepared(spark: SparkSession, data_dir: str):
    """Split rows, encoders fitted on the training rows, encoded train and test
    sets (stored, so fits read columns instead of recomputing), feature order."""
    split = split_rows(spark, data_dir)
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    train = SA.stratified_folds(train.drop("split"), LABEL)  # before encoding: the folds depend on all columns
    encoders = MD.fit_encoders(train)
    enc_path = work_dir(spark, "encoders")
    encoders = store(encoders, enc_path)
    cols = FT.feature_columns(split.drop("split"))
    enc_train_path, enc_test_path = work_dir(spark, "train"), work_dir(spark, "test")
    return (split, encoders, store(MD.encode(train, encoders), enc_train_path),
            store(MD.encode(test, encoders), enc_test_path), cols)


# ------------------------------------------------------------------ simple jobs

def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.fit_encoders(labelled(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select("shipment_id", "ingested_at", F.col(LABEL).alias("label"), "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_rows(spark, data_dir).where("split = 'train'").drop("split")
    return SA.stratified_folds(train, LABEL).select("shipment_id", "ingested_at", F.col(LABEL).alias("label"),
                                                    "fold")


def time_ordered_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.time_ordered_holdout(labelled(spark, data_dir)).select(
        "shipment_id", "ingested_at", "ship_date", F.col(LABEL).alias("label"), "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.class_weights(labelled(spark, data_dir), LABEL).select(
        "shipment_id", "ingested_at", F.col(LABEL).alias("label"), "pos_weight", "weight")


CANDIDATE_SCHEMA = T.StructType([
    T.StructField("candidate", T.IntegerType()), T.StructField("n_estimators", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()), T.StructField("learning_rate", T.DoubleType()),
    T.StructField("subsample", T.DoubleType()), T.StructField("colsample_bytree", T.DoubleType()),
    T.StructField("min_child_weight", T.IntegerType()), T.StructField("gamma", T.DoubleType()),
    T.StructField("scale_pos_weight", T.IntegerType())])


def candidate_table(spark: SparkSession, candidates: list[dict]) -> DataFrame:
    rows = [(i, *[float(c[k]) if k not in MD.INT_PARAMS else int(c[k]) for k in MD.PARAM_GRID])
            for i, c in enumerate(candidates)]
    return spark.createDataFrame(rows, CANDIDATE_SCHEMA)


def random_search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 drawn settings, each paired with the three folds and their row counts."""
    train = split_rows(spark, data_dir).where("split = 'train'").drop("split")
    folds = SA.stratified_folds(train, LABEL)
    per = folds.groupBy("fold").agg(F.count(F.lit(1)).alias("held_rows"),
                                    F.sum(F.col(LABEL)).cast("long").alias("held_disrupted"))
    totals = per.agg(F.sum("held_rows").alias("__n"), F.sum("held_disrupted").alias("__d"))
    per = per.crossJoin(F.broadcast(totals)).select(
        "fold", (F.col("__n") - F.col("held_rows")).cast("long").alias("fit_rows"),
        (F.col("__d") - F.col("held_disrupted")).cast("long").alias("fit_disrupted"), "held_rows", "held_disrupted")
    cands = candidate_table(spark, MD.draw_candidates())
    return cands.crossJoin(F.broadcast(per)).select(
        "candidate", "fold", *[c for c in CANDIDATE_SCHEMA.fieldNames() if c != "candidate"],
        "fit_rows", "fit_disrupted", "held_rows", "held_disrupted")


# ------------------------------------------------------------------ fitting

def _scored_frame(scored: DataFrame) -> DataFrame:
    return scored.select(F.col(LABEL).alias("label"), F.col("probability").alias("score"), "prediction")


def _test_measures(scored: DataFrame) -> dict:
    m = MT.binary_metrics(_scored_frame(scored), prediction=F.col("prediction") == 1).first()
    auc = MT.roc_auc(_scored_frame(scored)).first().roc_auc
    return {"recall": m.recall, "precision": m.precision, "f1": m.f1, "roc_auc": auc, "tp": m.tp, "fp": m.fp}


def fit_disruption_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset boosted trees fitted on the training split; test rows scored."""
    _, _, train, test, cols = _prepared(spark, data_dir)
    model = MD.fit_classifier(train, cols, MD.PRESET, LABEL)
    return MD.predict(model, test, cols).select(
        "shipment_id", "ingested_at", F.col(LABEL).alias("label"), "probability", "prediction")


def _cross_validate(train: DataFrame, cols: list[str], candidates: list[dict]) -> list[tuple[int, float, list[float]]]:
    """Mean and per-fold recall of class 1 for each candidate."""
    fits = [dict(c, held=fold) for c in candidates for fold in range(SA.FOLDS)]
    models = BO.fit_models(train, cols, fits, LABEL, SA.SEED, held_col="fold")
    found = BO.recalls(train, models, cols, fits, LABEL, "fold")
    by = [[float(found[i * SA.FOLDS + fold]) for fold in range(SA.FOLDS)] for i in range(len(candidates))]
    return [(i, sum(r) / len(r), r) for i, r in enumerate(by)]


def _search(spark: SparkSession, data_dir: str):
    split, encoders, train, test, cols = _prepared(spark, data_dir)
    candidates = MD.draw_candidates()
    results = _cross_validate(train, cols, candidates)
    best_i, best_mean, _ = max(results, key=lambda r: (r[1], -r[0]))
    best = candidates[best_i]
    model = MD.fit_classifier(train, cols, best, LABEL)
    return split, encoders, train, test, cols, candidates, results, best_i, best_mean, model


def cross_validate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, train, _, cols = _prepared(spark, data_dir)
    results = _cross_validate(train, cols, MD.draw_candidates())
    schema = "candidate int, mean_recall double, fold_recalls array<double>"
    return spark.createDataFrame([(i, m, f) for i, m, f in results], schema)


def random_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, _, test, cols, candidates, _, best_i, best_mean, model = _search(spark, data_dir)
    test_recall = MD.recall_of(MD.predict(model, test, cols), LABEL)
    c = candidates[best_i]
    row = (best_i, *[int(c[k]) if k in MD.INT_PARAMS else float(c[k]) for k in MD.PARAM_GRID],
           float(best_mean), float(test_recall))
    schema = T.StructType(CANDIDATE_SCHEMA.fields + [T.StructField("mean_recall", T.DoubleType()),
                                                     T.StructField("test_recall", T.DoubleType())])
    return spark.createDataFrame([row], schema)


def train_model(spark: SparkSession, data_dir: str, root: str | None = None) -> dict:
    """Full training: search, refit, test measures, class report, saved bundle."""
    _, encoders, _, test, cols, candidates, _, best_i, _, model = _search(spark, data_dir)
    scored = MD.predict(model, test, cols).persist()
    measures = _test_measures(scored)
    report = MT.classification_report(_scored_frame(scored), prediction=F.col("prediction") == 1).collect()
    log.info("classification report:\n%s", "\n".join(
        f"{r.row_label:>12} {r.precision} {r.recall} {r.f1} {r.support}" for r in report))
    params = {k: float(v) for k, v in candidates[best_i].items()}
    path = MD.save_bundle(spark, root or models_root(spark, data_dir), model, encoders, cols, params)
    scored.unpersist()
    return dict(measures, best_params=params, model_path=path)


TRAIN_RESULT_SCHEMA = ("recall double, precision double, f1 double, roc_auc double, "
                       "best_params map<string,double>, model_path string")


def train_disruption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    r = train_model(spark, data_dir)
    return spark.createDataFrame([(r["recall"], r["precision"], r["f1"], r["roc_auc"], r["best_params"],
                                   r["model_path"])], TRAIN_RESULT_SCHEMA)


def save_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train as ``train_disruption_model`` does, save the chosen model and list the bundle's parts."""
    path = train_model(spark, data_dir)["model_path"]
    model, enc, feats, _ = MD.load_bundle(spark, path)
    return spark.createDataFrame([(path, json.dumps(feats), enc.count(), len(model.roots))],
                                 "model_path string, features string, encoded_values long, trees int")


def score_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with the latest saved bundle (training one first if none exists)."""
    model, encoders, cols, _ = MD.load_bundle(spark, _latest_or_new_bundle(spark, data_dir))
    test = split_rows(spark, data_dir).where("split = 'test'")
    return MD.score_rows(model, encoders, cols, test).select(
        "shipment_id", "ingested_at", F.col(LABEL).alias("label"), "probability", "prediction")


def _flagged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.build_features(tables.shipments(spark, data_dir), tables.supplier_reports(spark, data_dir),
                             outcome_flag=True, latest_flag=True, store_between=True)


def _still_open(features: DataFrame) -> DataFrame:
    return features.where(F.col("is_latest") & ~F.col("has_outcome")).drop("is_latest", "has_outcome")


def open_shipment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of each shipment whose latest record has no outcome yet."""
    return _still_open(_flagged_features(spark, data_dir))


def score_new_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every open shipment with the latest saved bundle (training
    one first if none exists) and write the scores table."""
    model, encoders, cols, _ = MD.load_bundle(spark, _latest_or_new_bundle(spark, data_dir))
    scores = MD.score_rows(model, encoders, cols, open_shipment_features(spark, data_dir)) \
        .select("shipment_id", "probability", "prediction")
    out = work_dir(spark, "open_shipment_scores")
    scores.write.parquet(out)
    return spark.read.parquet(out)


def _latest_or_new_bundle(spark: SparkSession, data_dir: str) -> str:
    root = models_root(spark, data_dir)
    try:
        return MD.latest_bundle(spark, root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return train_model(spark, data_dir)["model_path"]


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model input of the latest saved bundle (training one
    first if none exists): its share of the trees' split gain,
    so operations staff can see what drives the disruption scores."""
    model, _, cols, _ = MD.load_bundle(spark, _latest_or_new_bundle(spark, data_dir))
    rows = [(i, *x) for i, x in enumerate(zip(cols, model.importances().tolist()))]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def class_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset fit once per positive-class weight, measured on the test split."""
    _, _, train, test, cols = _prepared(spark, data_dir)
    models = BO.fit_models(train, cols, [MD.weighted_preset(w) for w in SA.POSITIVE_WEIGHTS], LABEL, SA.SEED)
    rows = []
    for i, w in enumerate(SA.POSITIVE_WEIGHTS):
        m = _test_measures(MD.predict(BO.load_model(models, i), test, cols))
        rows.append((int(w), m["recall"], m["precision"], m["f1"], m["roc_auc"], int(m["tp"] + m["fp"])))
    return spark.createDataFrame(rows, "pos_weight int, recall double, precision double, f1 double, "
                                       "roc_auc double, positives_predicted long")


#: Early stopping: successive trees without a lower validation loss before stopping.
EARLY_STOPPING_PATIENCE = 50
VALIDATION_SHARE = 0.1


def best_iteration(losses: list[float], patience: int = EARLY_STOPPING_PATIENCE) -> int:
    """Trees to keep: the best count seen before ``patience`` trees in a row
    failed to lower the loss."""
    best_k, best, since = 1, float("inf"), 0
    for k, loss in enumerate(losses, start=1):
        if loss < best:
            best_k, best, since = k, loss, 0
        else:
            since += 1
            if since >= patience:
                break
    return best_k


def early_stopping_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset model with early stopping on validation log loss.

    A tenth of the training rows (stratified, seeded) is held for validation. The loss on
    them after each tree picks the number of trees that are kept and tested.
    """
    _, _, train, test, cols = _prepared(spark, data_dir)
    marked = SA.stratified_split(train, LABEL, test_share=VALIDATION_SHARE, seed=SA.SEED).withColumn(
        "valid", (F.col("split") == "test").cast("int"))
    model = BO.load_model(BO.fit_models(marked, cols, [dict(MD.PRESET, valid=1)], LABEL, SA.SEED, held_col="valid"))
    keep = best_iteration(model.losses.tolist())
    auc = _test_measures(MD.predict(model.first(keep), test, cols))["roc_auc"]
    return spark.createDataFrame([(keep, float(model.losses[keep - 1]), float(auc))],
                                 "trees_used int, validation_log_loss double, test_roc_auc double")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model input has moved from the training rows to the open shipments.

    Both sides come from one feature table, so that the features are built once."""
    rows = _flagged_features(spark, data_dir).where(F.col("has_outcome") | F.col("is_latest"))
    rows = store(rows, work_dir(spark, "features"))
    known = rows.where("has_outcome").drop("is_latest", "has_outcome")
    return DR.drift_report(known, _still_open(rows), FT.feature_columns(known))


#: Share of disruptions that flagged shipments are to include.
TARGET_RECALL = 0.84
#: Preset with as many trees as early stopping keeps, for jobs that don't fix their number.
SHORT_PRESET = dict(MD.PRESET, n_estimators=130)


def recall_threshold(scored: DataFrame, target: float = TARGET_RECALL) -> float:
    """Greatest probability at which flagging all rows from it on finds ``target`` of the disrupted rows.

    ``scored`` has ``probability`` and the label. Equal probabilities are counted first and
    added up over ranges of them, so no task sorts the whole table.
    """
    positive = scored.where(F.col(LABEL) == 1).groupBy("probability").agg(F.count(F.lit(1)).alias("n"))
    total = positive.agg(F.sum("n")).first()[0] or 0
    reached = running_totals(positive, "probability", ["n"]).where(total - F.col("n_le") + F.col("n") >= target * total)
    return reached.agg(F.max("probability")).first()[0]


def high_recall_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that flags 84 % of disruptions on validation rows, and what it does on the test rows."""
    _, _, train, test, cols = _prepared(spark, data_dir)
    marked = SA.stratified_split(train, LABEL)
    model = MD.fit_classifier(marked.where("split = 'train'"), cols, SHORT_PRESET, LABEL)
    valid = MD.predict(model, marked.where("split = 'test'"), cols).select(LABEL, "probability").persist()
    threshold = recall_threshold(valid)

    def counts(scored):
        flagged = F.col("probability") >= F.lit(threshold)
        return scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(flagged).alias("flagged"), F.sum(LABEL).alias("pos"),
                          F.count_if(flagged & (F.col(LABEL) == 1)).alias("hits")).first()

    v, t = counts(valid), counts(MD.predict(model, test, cols))
    valid.unpersist()
    share = lambda a, b: float(a / b) if b else None
    return spark.createDataFrame(
        [(threshold, share(v.hits, v.pos), share(t.hits, t.pos), share(t.hits, t.flagged), share(t.flagged, t.n))],
        "threshold double, validation_recall double, test_recall double, test_precision double, flagged_share double")


#: Quarters of a backtest whose models are fitted at the same time.
BACKTESTS_AT_ONCE = 4


def backtest(rows: DataFrame, feature_cols: list[str], start: dt.date, end: dt.date) -> tuple:
    """Fit on what was loaded before ``start`` and measure on shipments that left from then until ``end``.

    Disrupted training rows weigh as much as the others together, so that a probability above
    0.5 means likelier disrupted than usual. Without training rows every probability is 0.5.
    Returns the counts of training, test and disrupted test rows, the ROC AUC of the model and
    of the upstream risk score, recall and precision.
    """
    known = rows.where(F.col("ingested_at") < F.lit(start))
    later = rows.where((F.col("ship_date") >= F.lit(start)) & (F.col("ship_date") < F.lit(end)))
    n, disrupted = known.agg(F.count(F.lit(1)), F.coalesce(F.sum(LABEL), F.lit(0))).first()
    balanced = dict(SHORT_PRESET, scale_pos_weight=(n - disrupted) / disrupted if 0 < disrupted < n else 1)
    encoders = MD.fit_encoders(known).persist()
    model = MD.fit_classifier(MD.encode(known, encoders), feature_cols, balanced, LABEL)
    scored = MD.predict(model, MD.encode(later.withColumn("upstream", F.col("risk_score")), encoders), feature_cols) \
        .select(F.col(LABEL).alias("label"), "probability", "prediction", "upstream").persist()
    m = MT.binary_metrics(scored.withColumn("score", F.col("probability")), prediction=F.col("prediction") == 1).first()
    auc, risk_auc = (MT.roc_auc(scored.select("label", F.col(c).alias("score"))).first()
                     for c in ("probability", "upstream"))
    scored.unpersist()
    encoders.unpersist()
    tests = auc.positives + auc.negatives
    return n, tests, auc.positives, auc.roc_auc, risk_auc.roc_auc, float(m.recall), float(m.precision)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How forecasts would have done in each past quarter, with a model that knew only earlier loads."""
    rows = labelled(spark, data_dir)
    cols = FT.feature_columns(rows)
    first = F.trunc("ship_date", "quarter")
    quarters = sorted(r[0] for r in rows.where("ship_date is not null").select(first).distinct().collect())[1:]
    following = lambda q: dt.date(q.year + q.month // 10, (q.month + 2) % 12 + 1, 1)
    with ThreadPoolExecutor(BACKTESTS_AT_ONCE) as pool:
        found = list(pool.map(lambda q: (q, *backtest(rows, cols, q, following(q))), quarters))
    return spark.createDataFrame(found, "quarter date, train_rows long, test_rows long, test_disrupted long, "
                                        "roc_auc double, risk_auc double, recall double, precision double")
