"""Jobs with models and stages of the caller's own: screening, reports, history features, calibration, imitation."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.operators import any_model, calibration, evaluation as ev, modeling as ml
from scorewise.operators.history import with_history
from scorewise.operators.ranking import checkpoint_reliably, join_on_keys, rank_within
from scorewise.plans.modeling import fitting_layout, train_and_score
from scorewise.session import work_dir
from scorewise.tables import ENCOUNTER_FEATURES, ENCOUNTER_LABEL, distinct_stays, read_table, usable_scores

SCREENED = ["age", "length_of_stay", "prior_visits", "lab_glucose", "lab_creatinine", "is_emergency", "facility_code"]
TREE_FEATURES = ["age", "length_of_stay", "prior_visits", "lab_glucose", "lab_creatinine"]


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stays with a 0/1 ``label``; every fifth id is ``test``, the others are ``train``."""
    stays = distinct_stays(read_table(spark, folder, "encounters")).where(F.col(ENCOUNTER_LABEL).isin(0, 1))
    held_out = F.pmod("encounter_id", F.lit(5)) == 0
    return stays.withColumns({"label": F.col(ENCOUNTER_LABEL), "split": F.when(held_out, "test").otherwise("train")})


def feature_screening_job(spark: SparkSession, folder: str) -> DataFrame:
    """How well each feature alone predicts readmission: one risk table per feature, compared by AUC.

    Numbers are rounded down to whole ones first, so that a value has enough stays.
    """
    stays = _labelled(spark, folder)
    whole = [F.when(F.isnan(name), "NaN").otherwise(F.floor(name).cast("string")).alias(name)
             if dict(stays.dtypes)[name] in ("double", "int") else F.col(name) for name in SCREENED]
    stays = checkpoint_reliably(stays.select("split", "label", *whole))
    table = any_model.RiskTable()
    fitted = table.fit(stays.where("split = 'train'"), [{table.inputCol: name} for name in SCREENED])
    models = dict(zip(SCREENED, fitted))
    sizes = spark.createDataFrame([(name, model.table.count()) for name, model in models.items()], "feature string, train_values long")
    compared = any_model.compare_models(models, stays)
    return sizes.join(compared, F.col("feature") == F.col("model_name")).select("feature", "train_values", "auc_train", "auc_test")


def fitted_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points and AUC of the stored trees on training and held-out stays, without refitting them."""
    nodes = read_table(spark, folder, "tree_nodes")
    names = sorted(row[0] for row in nodes.select("model_name").distinct().collect())  # one row per stored model
    models = {name: any_model.StoredTree(nodes.where(F.col("model_name") == name), TREE_FEATURES) for name in names}
    return any_model.model_report(models, _labelled(spark, folder).select("split", "label", *TREE_FEATURES))


def clean_for_history(raw: DataFrame) -> DataFrame:
    """One row per stay: unknown ages and discharges before the admission become NULL."""
    discharged = F.when(F.col("discharge_ts") >= F.col("admit_ts"), F.col("discharge_ts"))
    return ml.clean_stays(raw.withColumns({"discharge_ts": discharged, "age": F.when(F.col("age") != 999, F.col("age"))}),
                          keep=["patient_id", "admit_ts", "discharge_ts"], unknown_age=None)


def history_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission risk of every stay, learned from its features and the patient's earlier stays."""
    estimator = ml.model_pipeline(LogisticRegression(regParam=1e-4), [*ENCOUNTER_FEATURES, "stays_last_year", "days_since_discharge"])
    return train_and_score(
        spark, read_table(spark, folder, "encounters"), work_dir(spark, "history-risk"), clean=clean_for_history,
        build_features=with_history, estimator=estimator, score_all=True,
        keep=["encounter_id", "patient_id", "age", "stays_last_year", "days_since_discharge", "label"])


def score_calibration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated readmission probability of each test score, learned from the validation scores of its model."""
    scores = read_table(spark, folder, "model_scores").where("score IS NOT NULL AND NOT isnan(score)")
    path = work_dir(spark, "calibrations")
    calibration.save_calibrations(spark, calibration.fit_calibrations(usable_scores(scores.where("split = 'validation'"))), path)
    return calibration.calibrate(scores.where("split = 'test'").select("score_id", "model_name", "score"),
                                 calibration.load_calibrations(spark, path))


def surrogate_model_job(spark: SparkSession, folder: str, imitated: str = "gbt_v3") -> DataFrame:
    """Imitate a model's scores with a simple regression, chosen by its mean R² over four folds of the training scores.

    The candidates' R² and the winning model are saved under the run's folder.
    """
    scores = read_table(spark, folder, "model_scores").where((F.col("model_name") == imitated) & ~F.isnan("score") & F.col("score").isNotNull())
    stays = ml.clean_stays(read_table(spark, folder, "encounters"), keep=[]).drop("label")
    rows = checkpoint_reliably(scores.select("score_id", "encounter_id", "score", "split").join(stays, "encounter_id"))
    ranked = rank_within(rows.where("split = 'train'"), [], [F.asc("score_id")], "_rank", "_size")
    train = checkpoint_reliably(fitting_layout(ranked.withColumn("fold", F.floor((F.col("_rank") - 1) * 4 / F.col("_size")).cast("int"))))
    columns = {"labelCol": "score", "featuresCol": "features"}
    simple = [LinearRegression(**columns), *(DecisionTreeRegressor(maxDepth=depth, seed=ml.SEED, **columns) for depth in (3, 5, 8))]
    tuned = any_model.tune([(ml.model_pipeline(model), {}) for model in simple], train, RegressionEvaluator(labelCol="score", metricName="r2"))
    path = work_dir(spark, "surrogate")
    names = ["linear regression", *(f"regression tree of depth {depth}" for depth in (3, 5, 8))]
    spark.createDataFrame([(name, mean, i == tuned.best) for i, (name, mean) in enumerate(zip(names, tuned.means))],
                          "candidate string, mean_r2 double, is_best boolean").write.parquet(f"{path}/candidates")
    tuned.model.save(f"{path}/model")
    return tuned.model.transform(rows.where("split = 'test'")).select(
        "score_id", "encounter_id", "score", F.col("prediction").alias("surrogate_score"))


def walk_forward_backtest_job(spark: SparkSession, folder: str, first: dt.date = dt.date(2022, 1, 1)) -> DataFrame:
    """Score each quarter's stays with a model that knew only outcomes from at least 30 days before the quarter.

    A quarter whose training stays lack a class has no scores and no AUC.
    """
    stays = ml.clean_stays(read_table(spark, folder, "encounters"), keep=["admit_ts", "discharge_ts"])
    stays = checkpoint_reliably(stays.withColumn("quarter_start", F.trunc(F.to_date("admit_ts"), "quarter")))
    stays = checkpoint_reliably(fitting_layout(stays))
    quarters = sorted(row[0] for row in stays.where(F.col("quarter_start") >= F.lit(first)).select("quarter_start").distinct().collect())

    def backtest(quarter: dt.date) -> DataFrame:
        start = F.lit(quarter).cast("timestamp_ntz")
        known = stays.where(F.col("label").isin(0, 1) & (F.col("admit_ts") < start)
                            & (F.col("discharge_ts") + F.expr("INTERVAL 30 DAYS") <= start))
        sizes = dict(known.groupBy("label").count().collect())
        rows = stays.where(F.col("quarter_start") == F.lit(quarter))
        kept = ["encounter_id", "quarter_start", "label"]
        if len(sizes) == 2:
            scored = ml.score_rows(ml.model_pipeline(LogisticRegression(regParam=1e-4)).fit(known), rows, kept)
        else:
            scored = rows.select(*kept, F.lit(None).cast("double").alias("score"))
        return scored.withColumn("train_stays", F.lit(sum(sizes.values())).cast("long"))

    tested = stays.where("false").select("encounter_id", "quarter_start", "label", F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("train_stays"))
    for scored in ml.in_parallel([lambda q=q: backtest(q) for q in quarters]):
        tested = tested.unionByName(scored)
    tested = checkpoint_reliably(tested)
    auc = ev.roc_auc(usable_scores(tested), ["quarter_start"]).select("quarter_start", "auc")
    return join_on_keys(tested, auc, ["quarter_start"], "left").select(
        "encounter_id", "quarter_start", "label", "train_stays", "score", "auc")
