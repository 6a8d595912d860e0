"""Models learned from the exchange table with Spark MLlib.

Categorical inputs are indexed (the index holds one entry per category, not
per row) and one-hot encoded; estimators train on distributed data and
score with native expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Interaction, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.functions.codes import language
from mobiflow.functions.stay import destination, grant_amount, stay_length
from mobiflow.session import written_once


def _encoders(cols: list[str]) -> list:
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep", dropLast=False))
    return stages


def _category(c) -> F.Column:
    """Categorical text as a non-empty label ('' is a real category here)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("="), F.coalesce(col, F.lit("?")))


def grant_rows(m: DataFrame) -> DataFrame:
    """Study and placement stays with a destination and a positive length."""
    rows = m.where(F.col("mobility_type").isin("S", "P")).select(
        "source_file",
        "line_no",
        _category("mobility_type").alias("mobility_type"),
        _category("study_level").alias("level"),
        _category("country_of_home_institution").alias("home"),
        destination().alias("destination"),
        stay_length().alias("stay_length"),
        grant_amount().alias("grant_amount"),
    )
    rows = rows.where(F.col("destination").isNotNull() & (F.col("stay_length") > 0))
    return rows.withColumn("destination", _category("destination"))


def fit_grant_model(rows: DataFrame):
    """Linear model of the grant with a monthly rate per destination and
    per type: interactions of their one-hot vectors with the stay length."""
    stages = _encoders(["destination", "mobility_type", "level", "home"]) + [
        Interaction(inputCols=["destination_vec", "stay_length"], outputCol="dest_x_len"),
        Interaction(inputCols=["mobility_type_vec", "stay_length"], outputCol="type_x_len"),
        VectorAssembler(
            inputCols=["dest_x_len", "type_x_len", "stay_length", "destination_vec", "mobility_type_vec", "level_vec", "home_vec"],
            outputCol="features",
        ),
        LinearRegression(featuresCol="features", labelCol="grant_amount", regParam=0.01, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(rows.where(F.col("grant_amount") > 0))


def grant_regression(m: DataFrame) -> DataFrame:
    """(source_file, line_no, predicted_grant) for every study or placement
    stay with a destination and positive length; trained on positive grants."""
    rows = written_once(grant_rows(m))
    model = fit_grant_model(rows)
    return model.transform(rows).select(
        "source_file", "line_no", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_grant")
    )


def full_year_rows(m: DataFrame) -> DataFrame:
    """Study stays with a known length: facts known before the stay, and the label."""
    return m.where((F.col("mobility_type") == "S") & F.col("length_study_period").isNotNull()).select(
        "source_file",
        "line_no",
        F.coalesce(F.col("age").cast("double"), F.lit(0.0)).alias("age_value"),
        F.col("age").isNull().cast("double").alias("age_missing"),
        _category("gender").alias("gender_code"),
        _category("study_level").alias("level"),
        _category("country_of_home_institution").alias("home"),
        _category(destination()).alias("destination"),
        _category(language()).alias("language"),
        (F.col("length_study_period") >= 7).cast("double").alias("label"),
    )


def fit_full_year_model(rows: DataFrame):
    """Logistic model of the label.  Students alike in all facts and the label
    are one weighted row, so each iteration costs as much as there are kinds."""
    cats = ["gender_code", "level", "home", "destination", "language"]
    stages = _encoders(cats) + [
        Interaction(inputCols=["level_vec", "home_vec"], outputCol="level_x_home"),
        VectorAssembler(inputCols=["age_value", "age_missing", "level_x_home"] + [f"{c}_vec" for c in cats], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="students", regParam=0.001, maxIter=100),
    ]
    kinds = rows.groupBy("age_value", "age_missing", *cats, "label").agg(F.count(F.lit(1)).cast("double").alias("students"))
    return Pipeline(stages=stages).fit(kinds)


def full_year_classifier(m: DataFrame) -> DataFrame:
    """(source_file, line_no, p_full): chance that a study stay lasts the full year."""
    rows = written_once(full_year_rows(m))
    model = fit_full_year_model(rows)
    return model.transform(rows).select(
        "source_file", "line_no", vector_to_array("probability")[1].alias("p_full")
    )


# Destination codes are spread over this many profile slots by hash.
DESTINATION_SLOTS = 32


def institution_profiles(m: DataFrame) -> DataFrame:
    """Per sending institution: volume, type and level mix, mean length and
    grant, and the spread of its destinations over hashed slots."""
    rows = m.where(F.col("home_institution") != "").select(
        F.col("home_institution").alias("institution"),
        "mobility_type",
        "study_level",
        destination().alias("destination"),
        stay_length().alias("stay_length"),
        grant_amount().alias("grant_amount"),
    )
    rows = written_once(rows)
    n = F.count(F.lit(1))
    base = rows.groupBy("institution").agg(
        n.alias("n_exchanges"),
        (F.count_if(F.col("mobility_type") == "S") / n).alias("share_study"),
        (F.count_if(F.col("mobility_type") == "P") / n).alias("share_placement"),
        (F.count_if(F.col("study_level") == "1") / n).alias("share_first"),
        (F.count_if(F.col("study_level") == "2") / n).alias("share_second"),
        F.coalesce(F.avg("stay_length"), F.lit(0.0)).alias("mean_length"),
        F.coalesce(F.avg("grant_amount"), F.lit(0.0)).alias("mean_grant"),
    )
    slots = (
        rows.where(F.col("destination").isNotNull())
        .groupBy("institution", F.pmod(F.xxhash64("destination"), F.lit(DESTINATION_SLOTS)).alias("slot"))
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("institution")
        .agg(F.map_from_entries(F.collect_list(F.struct("slot", "c"))).alias("_m"), F.sum("c").alias("_t"))
        .select(
            "institution",
            F.transform(
                F.sequence(F.lit(0), F.lit(DESTINATION_SLOTS - 1)),
                lambda i: F.coalesce(F.col("_m")[i.cast("bigint")], F.lit(0)) / F.col("_t"),
            ).alias("destination_mix"),
        )
    )
    return base.join(slots, "institution", "left").withColumn(
        "destination_mix",
        F.coalesce("destination_mix", F.array_repeat(F.lit(0.0), DESTINATION_SLOTS)),
    )


def institution_clusters(m: DataFrame, k: int = 8, seed: int = 11) -> DataFrame:
    """K-means clusters of sending institutions by their exchange profile.

    Output: institution, cluster, n_exchanges, share_study, mean_length,
    mean_grant.
    """
    # Scaling, clustering and the result each read the profiles.
    profiles = written_once(institution_profiles(m)).withColumn("log_volume", F.log1p("n_exchanges")).withColumn(
        "mix_vec", array_to_vector("destination_mix")
    )
    stages = [
        VectorAssembler(
            inputCols=["log_volume", "share_study", "share_placement", "share_first", "share_second", "mean_length", "mean_grant", "mix_vec"],
            outputCol="raw_features",
        ),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ]
    model = Pipeline(stages=stages).fit(profiles)
    return model.transform(profiles).select(
        "institution", F.col("cluster").cast("int").alias("cluster"), "n_exchanges", "share_study", "mean_length", "mean_grant"
    )
