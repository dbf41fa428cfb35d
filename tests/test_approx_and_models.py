"""Approximate aggregates against exact counts, and the models' held-out quality."""

import math
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from filingmap.functions.dates import month_start
from filingmap.functions.normalise import file_day, mask_ip, repair_cik
from filingmap.operators import approx, crawlers, stored
from filingmap.schemas import ACCESS_LOG
from filingmap.session import run_folder
from filingmap.sources.tables import Tables
from tests.conftest import data_root, plan_of


def log(spark, name="sf0.01"):
    return Tables(spark, os.path.join(data_root(), name)).access_log


def test_distinct_address_estimates_within_bounds(spark):
    lines = log(spark)
    est = approx.distinct_addresses_per_month(lines)
    exact = (lines.select(month_start(file_day("source_file")).alias("month"),
                          mask_ip("ip").alias("ip_net"), repair_cik("cik", "accession").alias("cik_norm"))
             .where("ip_net IS NOT NULL AND cik_norm IS NOT NULL")
             .groupBy("month", "cik_norm").agg(F.countDistinct("ip_net").alias("x"), F.count(F.lit(1)).alias("n")))
    rows = est.join(exact, ["month", "cik_norm"]).collect()
    assert len(rows) == est.count() == exact.count()
    errs = [abs(r["addresses_est"] - r["x"]) / r["x"] for r in rows]
    assert all(r["lines"] == r["n"] for r in rows)
    assert all(r["addresses_est"] == r["x"] for r in rows if r["x"] < 100)
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_top_companies_guarantees(spark):
    for name in ("sf0.01", "odd"):
        lines = log(spark, name)
        keyed = (lines.select(month_start(file_day("source_file")).alias("month"),
                              repair_cik("cik", "accession").alias("cik_norm"))
                 .where("cik_norm IS NOT NULL"))
        exact = {(r["month"], r["cik_norm"]): r["n"] for r in
                 keyed.groupBy("month", "cik_norm").agg(F.count(F.lit(1)).alias("n")).collect()}
        month_lines = {r["month"]: r["n"] for r in keyed.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
        # A small summary size forces the bound to be exercised.
        for k in (1000, 20):
            got = {(r["month"], r["cik_norm"]): r["lines_est"]
                   for r in approx.approx_top_companies(lines, k=k).collect()}
            bound = 0.001 if k == 1000 else 1.0 / (k + 1)
            for (m, c), e in got.items():
                assert exact[(m, c)] <= e <= exact[(m, c)] + bound * month_lines[m]
                if k == 1000:
                    assert exact[(m, c)] >= 0.005 * month_lines[m]
            for (m, c), n in exact.items():
                if n > 0.01 * month_lines[m]:
                    assert (m, c) in got


def test_request_quantiles_nearest_rank(spark):
    counts = Tables(spark, os.path.join(data_root(), "sf0.01")).access_counts
    daily = stored.daily_company_totals(counts)
    series = {}
    for r in daily.collect():
        series.setdefault(r["cik"], []).append(r["day_total"])
    for r in stored.request_quantiles(counts).collect():
        values = sorted(series[r["cik"]])
        n = len(values)
        assert r["days"] == n and r["max_day"] == values[-1]
        for p, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(x - rank) for x in ranks) <= max(0.01 * n, 0)


def test_crawler_model_quality_on_later_months(spark):
    lines = log(spark)
    path = run_folder(spark, "model-test") + "/model"
    scored = crawlers.train_and_score(lines, path, "2016-01-01", "2016-09-30", "2016-10-01", "2016-12-31")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.85
    units = crawlers.unit_features(lines).where(F.col("day") >= F.to_date(F.lit("2016-10-01")))
    assert scored.count() == units.count()
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_forecast_beats_a_weekday_average_on_held_out_days(spark):
    counts = Tables(spark, os.path.join(data_root(), "sf0.01")).access_counts
    parsed = counts.withColumn("d", F.to_date("date"))
    cut = parsed.agg(F.max("d")).first()[0]
    train = parsed.where(F.col("d") <= F.date_sub(F.lit(cut), 14)).drop("d")
    actual = stored.daily_company_totals(parsed.where(F.col("d") > F.date_sub(F.lit(cut), 14)).drop("d"))
    fc = stored.forecast_daily_requests(train, horizon=14)
    assert fc.count() == 14 * train.select("cik").distinct().count()
    # Plain version: each company's mean over all days of the same weekday.
    daily = stored.daily_company_totals(train.distinct())
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    weeks = ((last - first).days + 1) / 7
    plain = (daily.groupBy("cik", F.dayofweek("day").alias("dow")).agg((F.sum("day_total") / weeks).alias("plain")))
    joined = (fc.withColumn("dow", F.dayofweek("date")).join(plain, ["cik", "dow"], "left")
              .join(actual.withColumnRenamed("day", "date"), ["cik", "date"], "left").fillna(0))
    err = joined.agg(F.sum((F.col("forecast") - F.col("day_total")) ** 2).alias("model"),
                     F.sum((F.col("plain") - F.col("day_total")) ** 2).alias("plain")).first()
    assert err["model"] < err["plain"]


def test_heavy_hitter_bounds_on_made_up_skew(spark):
    # Made-up log: one company holds a third of the lines, a few more are common,
    # and a long tail of rare ones; spread over many small partitions.
    import random
    from filingmap.schemas import ACCESS_LOG
    rnd = random.Random(4)
    rows = []
    for i in range(9000):
        r = rnd.random()
        cik = "1000.0" if r < 1 / 3 else (f"{2000 + rnd.randrange(5)}.0" if r < 0.5 else f"{3000 + rnd.randrange(3000)}.0")
        rows.append(("1.2.3.abc", "2016-03-01", "00:00:00", "0.0", cik, "0001-16-1", "a", "200.0", "1.0",
                     "0.0", "0.0", "0.0", "0.0", "0.0", None, f"log201603{1 + i % 28:02d}.csv.gz"))
    lines = spark.createDataFrame(rows, ACCESS_LOG).repartition(24)
    exact = {}
    for r in rows:
        exact[r[4][:-2]] = exact.get(r[4][:-2], 0) + 1
    total = len(rows)
    for k in (1000, 30):
        got = {r["cik_norm"]: r["lines_est"] for r in approx.approx_top_companies(lines, k=k).collect()}
        for c, e in got.items():
            assert exact[c] <= e <= exact[c] + total / (k + 1)
        assert all(c in got for c, n in exact.items() if n > 0.01 * total)
        assert got["1000"] >= exact["1000"]


def test_top_companies_need_no_python_workers(spark):
    assert "InPandas" not in plan_of(approx.approx_top_companies(log(spark, "sf0.001")))


def test_crawler_model_reads_the_log_once(spark):
    lines = log(spark, "sf0.001")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    crawlers.train_and_score(lines.mapInArrow(counted, lines.schema), run_folder(spark, "model-test") + "/model",
                             "2016-01-01", "2016-09-30", "2016-10-01", "2016-12-31").collect()
    assert read.value == lines.count()


def test_crawler_units_count_distinct_values(spark):
    # Made-up lines of one address: two companies, one of them twice, and a line without a document.
    rows = [("1.2.3.abc", "2016-03-01", time, "0.0", cik, "0001-16-1", document, "200.0", "1.0", "0.0", "0.0", "0.0", "0.0",
             "0.0", None, "log20160301.csv.gz")
            for time, cik, document in [("00:00:00", "7.0", "a"), ("00:10:00", "7.0", "a"), ("02:00:00", "8.0", None)]]
    unit = crawlers.unit_features(spark.createDataFrame(rows, ACCESS_LOG)).first()
    assert (unit["lines"], unit["companies"], unit["filings"], unit["documents"], unit["hours"]) == (3, 2, 1, 1, 2)
