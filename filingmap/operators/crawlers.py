"""Telling crawler addresses from human ones by their daily behaviour.

A unit is one valid masked address on one file day. Its label is whether any
of its lines carries the crawler flag; its features come only from its other
fields: volume, breadth (companies, filings, documents), status mix, index
page share, missing browser share, referrer-less share and time spread. A
gradient-boosted tree model from Spark ML is trained on one period and
scores another; it is stored so later runs can score without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingmap.functions.ipv4 import is_valid_ipv4
from filingmap.functions.normalise import file_day, mask_ip, repair_cik
from filingmap.session import materialize

FEATURES = ["lines", "log_lines", "companies", "filings", "documents", "company_ratio",
            "ok_share", "redirect_share", "error_share", "index_share", "no_browser_share",
            "norefer_share", "idx_share", "hours", "spread_minutes", "mean_find", "mean_size_log"]


def unit_features(lines: DataFrame) -> DataFrame:
    """One row per (day, ip_net) of a valid address: label and behavioural features.

    Lines are sent to their unit once. Distinct values are then counted by their
    first lines there, which needs no copy of the lines for each kind of value.
    """
    status = F.col("code").try_cast("double")
    secs = F.unix_seconds(F.try_to_timestamp(F.concat_ws(" ", "date", "time"),
                                             F.lit("yyyy-MM-dd HH:mm:ss")))
    base = (lines.select(file_day("source_file").alias("day"), mask_ip("ip").alias("ip_net"),
                         repair_cik("cik", "accession").alias("cik_norm"), "accession",
                         "extention", status.alias("status"), "browser", "norefer", "idx",
                         "crawler", secs.alias("secs"),
                         F.col("find").try_cast("double").alias("find"),
                         F.col("size").try_cast("double").alias("size"))
            .where(is_valid_ipv4("ip_net") & F.col("day").isNotNull())
            .withColumn("hour", F.floor(F.col("secs") / 3600)).repartition("day", "ip_net"))
    for value in ("cik_norm", "accession", "extention", "hour"):
        place = F.row_number().over(Window.partitionBy("day", "ip_net", value).orderBy(value))
        base = base.withColumn(f"first_{value}", F.when(F.col(value).isNotNull() & (place == 1), 1))

    def share(cond):
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    units = base.groupBy("day", "ip_net").agg(
        F.max(F.when(F.col("crawler") == "1.0", 1).otherwise(0)).alias("label"),
        F.count(F.lit(1)).alias("lines"),
        F.count("first_cik_norm").alias("companies"),
        F.count("first_accession").alias("filings"),
        F.count("first_extention").alias("documents"),
        share((F.col("status") >= 200) & (F.col("status") < 300)).alias("ok_share"),
        share((F.col("status") >= 300) & (F.col("status") < 400)).alias("redirect_share"),
        share(F.col("status") >= 400).alias("error_share"),
        share(F.lower("extention").contains("index")).alias("index_share"),
        share(F.col("browser").isNull()).alias("no_browser_share"),
        share(F.col("norefer") == "1.0").alias("norefer_share"),
        share(F.col("idx") == "1.0").alias("idx_share"),
        F.count("first_hour").alias("hours"),
        ((F.max("secs") - F.min("secs")) / 60.0).alias("spread_minutes"),
        F.avg("find").alias("mean_find"),
        F.avg(F.log1p(F.greatest(F.col("size"), F.lit(0.0)))).alias("mean_size_log"))
    return (units.withColumn("log_lines", F.log1p("lines"))
            .withColumn("company_ratio", F.col("companies") / F.col("lines"))
            .fillna(0.0, subset=["spread_minutes", "mean_find", "mean_size_log"]))


def train(units: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit the feature assembly and a gradient-boosted tree classifier."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4,
                        stepSize=0.1, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(units.withColumn("label", F.col("label").cast("double")))


def score(model: PipelineModel, units: DataFrame) -> DataFrame:
    """(day, ip_net, label, score) with score the predicted crawler probability."""
    scored = model.transform(units.withColumn("label", F.col("label").cast("double")))
    return scored.select("day", "ip_net", F.col("label").cast("int"),
                         vector_to_array("probability")[1].alias("score"))


def train_and_score(lines: DataFrame, model_path: str, train_from: str, train_to: str,
                    score_from: str, score_to: str) -> DataFrame:
    """Train on units with day in [train_from, train_to], save the model, score the other range.

    Training reads the units many times, so they are computed once and written.
    """
    units = materialize(unit_features(lines), "address-days")
    model = train(units.where(F.col("day").between(F.to_date(F.lit(train_from)), F.to_date(F.lit(train_to)))))
    model.write().overwrite().save(model_path)
    reloaded = PipelineModel.load(model_path)
    return score(reloaded, units.where(F.col("day").between(F.to_date(F.lit(score_from)),
                                                            F.to_date(F.lit(score_to)))))
