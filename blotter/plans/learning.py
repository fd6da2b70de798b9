"""Models trained with Spark ML on the older extract and applied to the newer one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import parse_date
from blotter.functions.labels import hour_of, is_firearm

# Columns a firearm model may see: everything but the weapon columns.
FIREARM_FEATURES_CATEGORICAL = ["crm_cd", "premis_cd", "area", "hour", "vict_sex", "vict_descent", "status"]
FIREARM_FEATURES_NUMERIC = ["vict_age", "part_1_2"]
FIREARM_INPUT_COLUMNS = ["dr_no", "crm_cd", "premis_cd", "area", "time_occ", "vict_sex", "vict_descent",
                         "status", "vict_age", "part_1_2"]

# An arrest closes a case with status AA (adult) or JA (juvenile).
ARREST_STATUSES = ["AA", "JA"]
ARREST_FEATURES_CATEGORICAL = ["crm_cd", "premis_cd", "weapon_used_cd", "area", "hour", "vict_sex", "vict_descent"]
ARREST_FEATURES_NUMERIC = ["vict_age", "part_1_2"]
ARREST_INPUT_COLUMNS = ["dr_no", "crm_cd", "premis_cd", "weapon_used_cd", "area", "time_occ", "vict_sex",
                        "vict_descent", "vict_age", "part_1_2"]


def _features(df: DataFrame, categorical, numeric) -> DataFrame:
    cats = {c: F.coalesce((hour_of("time_occ") if c == "hour" else F.col(c)).cast("string"), F.lit("<null>"))
            for c in categorical}
    nums = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numeric}
    return df.withColumns({**{f"c_{c}": e for c, e in cats.items()}, **{f"n_{c}": e for c, e in nums.items()}})


def _pipeline(categorical, numeric, reg: float = 0.01):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    idx = StringIndexer(inputCols=[f"c_{c}" for c in categorical], outputCols=[f"i_{c}" for c in categorical],
                        handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"i_{c}" for c in categorical], outputCols=[f"v_{c}" for c in categorical],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"v_{c}" for c in categorical] + [f"n_{c}" for c in numeric],
                          outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=reg,
                            elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[idx, ohe, vec, lr])


def _probability_of_one(scored: DataFrame, out: str, keep=()) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    return scored.select("dr_no", vector_to_array("probability")[1].alias(out), *keep)


def firearm_use_classifier(older: DataFrame, newer: DataFrame, model_path: str | None = None,
                           keep=()) -> DataFrame:
    """Fit on the older extract; score every newer row with ``firearm_probability``.

    Only :data:`FIREARM_INPUT_COLUMNS` (and any ``keep`` columns carried
    through unchanged) are read from the newer extract, so its weapon
    columns are never scanned by the job.
    """
    train = _features(older.select(*FIREARM_INPUT_COLUMNS, is_firearm("weapon_used_cd").cast("double").alias("label")),
                      FIREARM_FEATURES_CATEGORICAL, FIREARM_FEATURES_NUMERIC)
    model = _pipeline(FIREARM_FEATURES_CATEGORICAL, FIREARM_FEATURES_NUMERIC).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    test = _features(newer.select(*FIREARM_INPUT_COLUMNS, *keep), FIREARM_FEATURES_CATEGORICAL, FIREARM_FEATURES_NUMERIC)
    return _probability_of_one(model.transform(test), "firearm_probability", keep)


def case_status_classifier(older: DataFrame, newer: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit an arrest model on the older extract; score newer rows with ``arrest_probability``."""
    label = F.coalesce(F.col("status").isin(ARREST_STATUSES), F.lit(False)).cast("double")
    train = _features(older.select(*ARREST_INPUT_COLUMNS, label.alias("label")),
                      ARREST_FEATURES_CATEGORICAL, ARREST_FEATURES_NUMERIC)
    model = _pipeline(ARREST_FEATURES_CATEGORICAL, ARREST_FEATURES_NUMERIC).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    test = _features(newer.select(*ARREST_INPUT_COLUMNS), ARREST_FEATURES_CATEGORICAL, ARREST_FEATURES_NUMERIC)
    return _probability_of_one(model.transform(test), "arrest_probability")


def area_under_roc(scored: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve, computed distributed by Spark ML."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                         metricName="areaUnderROC").evaluate(
        scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label)))


def daily_count_forecast(incidents: DataFrame, horizon_days: int = 28, history_weeks: int = 8) -> DataFrame:
    """Expected daily incidents per area for ``horizon_days`` after the last occurrence date.

    A seasonal mean: each future day gets the mean count of the same
    weekday over the last ``history_weeks`` weeks, days without incidents
    counting as zero.  Columns: area, forecast_date, expected_count.
    """
    occ = incidents.select("area", parse_date("date_occ").alias("d")).where(F.col("d").isNotNull())
    end = occ.agg(F.max("d")).first()[0]
    if end is None:
        return incidents.sparkSession.createDataFrame([], "area int, forecast_date date, expected_count double")
    start = F.date_sub(F.lit(end), history_weeks * 7 - 1)
    recent = (occ.where((F.col("d") >= start) & (F.col("d") <= F.lit(end)))
              .groupBy("area", F.dayofweek("d").alias("dow")).agg(F.count(F.lit(1)).alias("n")))
    areas = occ.select("area").distinct()
    future = areas.select("area", F.explode(F.sequence(F.date_add(F.lit(end), 1),
                                                       F.date_add(F.lit(end), horizon_days))).alias("forecast_date"))
    future = future.withColumn("dow", F.dayofweek("forecast_date"))
    return (future.join(recent, ["area", "dow"], "left")
            .select("area", "forecast_date", (F.coalesce("n", F.lit(0)) / F.lit(float(history_weeks))).alias("expected_count")))
