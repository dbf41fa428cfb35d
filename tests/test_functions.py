"""Column expressions on small made-up rows, including malformed ones."""

from pyspark.sql import functions as F

from filingmap import functions as fx
from filingmap.operators.geo import prepare_blocks


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_mask_ip_cuts_four_characters(spark):
    assert one(spark, fx.mask_ip("v"), "101.81.133.jja") == "101.81.133.0"
    assert one(spark, fx.mask_ip("v"), "10.1.2.123") == "10.1.2.0"
    assert one(spark, fx.mask_ip("v"), "145.90.38.4") == "145.90..0"
    assert one(spark, fx.mask_ip("v"), "abc") == ".0"
    assert one(spark, fx.mask_ip("v"), "") == ".0"
    assert one(spark, fx.mask_ip("v"), None) is None


def test_repair_cik(spark):
    df = spark.createDataFrame(
        [("1288776.0", "0001288776-16-000001", "1288776"),
         ("12345678.0", "0001193125-16-000001", "1193125"),
         ("99999999.0", "0000000000-16-000001", ""),
         ("1111111", None, "11111"),
         ("7", None, ""),
         ("12345678.0", None, None),
         (None, "0001-16-1", None)],
        "cik string, acc string, want string")
    for row in df.select(fx.repair_cik("cik", "acc").alias("got"), "want").collect():
        assert row["got"] == row["want"]


def test_ipv4_validation(spark):
    cases = {"1.2.3.0": 16909056, "255.255.255.0": 4294967040, "256.1.1.0": None,
             "145.90..0": None, ".0": None, "fe80::1ab:.0": None, "1.2.3.4.0": None,
             " 1.2.3.0": None}
    for text, want in cases.items():
        assert one(spark, fx.ipv4_to_long("v"), text) == want, text


def test_parse_network(spark):
    df = spark.createDataFrame([("10.0.0.5/16",), ("0.0.0.0/0",), ("1.2.3.4/33",),
                                ("2001:db8::/32",), ("junk",), ("1.2.3.256/8",)], "network string")
    rows = {r["network"]: r for r in prepare_blocks(df.withColumn("geoname_id", F.lit(1))).collect()}
    assert (rows["10.0.0.5/16"]["first_ip"], rows["10.0.0.5/16"]["last_ip"]) == (167772160, 167837695)
    assert rows["10.0.0.5/16"]["aligned"] is False
    assert rows["0.0.0.0/0"]["last_ip"] == 4294967295
    assert rows["1.2.3.4/33"]["family"] is None
    assert rows["2001:db8::/32"]["family"] == 6 and rows["2001:db8::/32"]["first_ip"] is None
    assert rows["junk"]["family"] is None and rows["1.2.3.256/8"]["family"] is None


def test_title_case_capitalises_letter_runs(spark):
    cases = {"AT&T INC.": "At&T Inc.", "3M CO": "3M Co", "O'REILLY AUTOMOTIVE": "O'Reilly Automotive",
             "1ST SOURCE": "1St Source", "ÉCOLE ÜBER": "École Über", "": "", " A\tB ": " A\tB "}
    for text, want in cases.items():
        assert one(spark, fx.title_case("v"), text) == want
    assert one(spark, fx.title_case("v"), None) is None


def test_strip_space_removes_any_white_space(spark):
    assert one(spark, fx.strip_space("v"), " \t NAME CO \n") == "NAME CO"


def test_strict_date(spark):
    for text, ok in {"2016-03-05": True, "2016-02-29": True, "2016-02-30": False,
                     "2016-13-01": False, "2016/03/05": False, " 2016-03-05": False, "": False}.items():
        assert (one(spark, fx.strict_date("v"), text) is not None) == ok, text


def test_like_pattern_keeps_wildcards_and_escapes_backslash(spark):
    assert one(spark, fx.like_keyword_pattern("v"), "a_b") == "%A_B%"
    assert one(spark, fx.like_keyword_pattern("v"), "x\\y") == "%X\\\\Y%"
    names = spark.createDataFrame([("X\\Y CORP",), ("XY CORP",)], "name string")
    got = names.where(F.like("name", F.lit("%X\\\\Y%"))).collect()
    assert [r["name"] for r in got] == ["X\\Y CORP"]


def test_file_day(spark):
    assert str(one(spark, fx.file_day("v"), "log20160229.csv.gz")) == "2016-02-29"
    assert one(spark, fx.file_day("v"), "readme.txt") is None
