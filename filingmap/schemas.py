"""Declared schemas of every table the jobs read or write; nothing is inferred."""

from pyspark.sql import types as T

# The fifteen fields of a log line, in file order ("extention" is spelled as in
# the published log format).
LOG_FIELDS = [
    "ip", "date", "time", "zone", "cik", "accession", "extention", "code", "size",
    "idx", "norefer", "noagent", "find", "crawler", "browser",
]

RAW_LOG = T.StructType([T.StructField(name, T.StringType(), True) for name in LOG_FIELDS])

ACCESS_LOG = T.StructType(RAW_LOG.fields + [T.StructField("source_file", T.StringType(), False)])

GEO_BLOCKS = T.StructType([
    T.StructField("network", T.StringType(), False),
    T.StructField("geoname_id", T.LongType(), True),
    T.StructField("registered_country_geoname_id", T.LongType(), True),
    T.StructField("is_anonymous_proxy", T.IntegerType(), True),
    T.StructField("postal_code", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
    T.StructField("accuracy_radius", T.IntegerType(), True),
])

GEO_LOCATIONS = T.StructType([
    T.StructField("geoname_id", T.LongType(), False),
    T.StructField("locale_code", T.StringType(), True),
    T.StructField("continent_code", T.StringType(), True),
    T.StructField("continent_name", T.StringType(), True),
    T.StructField("country_iso_code", T.StringType(), True),
    T.StructField("country_name", T.StringType(), True),
    T.StructField("subdivision_1_iso_code", T.StringType(), True),
    T.StructField("subdivision_1_name", T.StringType(), True),
    T.StructField("city_name", T.StringType(), True),
    T.StructField("time_zone", T.StringType(), True),
    T.StructField("is_in_european_union", T.IntegerType(), True),
])

CITY_COORDINATES = T.StructType([
    T.StructField("geoname_id", T.LongType(), False),
    T.StructField("country_name", T.StringType(), True),
    T.StructField("region_name", T.StringType(), True),
    T.StructField("city_name", T.StringType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lng", T.DoubleType(), True),
])

CIK_COMPANY = T.StructType([
    T.StructField("cik", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
])

ACCESS_COUNTS = T.StructType([
    T.StructField("geoname_id", T.LongType(), False),
    T.StructField("cik", T.StringType(), False),
    T.StructField("count", T.LongType(), False),
    T.StructField("date", T.StringType(), False),
    T.StructField("country_iso_code", T.StringType(), True),
])

REPORT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("requested_at", T.TimestampNTZType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("keyword", T.StringType(), True),
    T.StructField("cik", T.StringType(), True),
    T.StructField("start_date", T.StringType(), True),
    T.StructField("end_date", T.StringType(), True),
])

LOG_ARCHIVES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modification_time", T.TimestampNTZType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), False),
])

REPORTING_DUMP = T.StructType([
    T.StructField("dump_file", T.StringType(), False),
    T.StructField("line", T.StringType(), False),
])

READER_VISITS = T.StructType([
    T.StructField("visit_id", T.LongType(), False),
    T.StructField("ip_net", T.StringType(), True),
    T.StructField("started_at", T.TimestampNTZType(), False),
    T.StructField("ciks", T.ArrayType(T.StringType(), True), True),
])

# The daily fact: request counts per company and city, partitioned by date.
DAILY_FACT = T.StructType([
    T.StructField("date", T.DateType(), False),
    T.StructField("cik", T.StringType(), True),
    T.StructField("count", T.LongType(), False),
    T.StructField("country_iso_code", T.StringType(), True),
    T.StructField("geoname_id", T.LongType(), True),
])

FACT_COLUMNS = [f.name for f in DAILY_FACT.fields]

TABLE_SCHEMAS = {
    "access_log": ACCESS_LOG,
    "geo_blocks": GEO_BLOCKS,
    "geo_locations": GEO_LOCATIONS,
    "city_coordinates": CITY_COORDINATES,
    "cik_company": CIK_COMPANY,
    "access_counts": ACCESS_COUNTS,
    "report_requests": REPORT_REQUESTS,
    "log_archives": LOG_ARCHIVES,
    "reporting_dump": REPORTING_DUMP,
    "reader_visits": READER_VISITS,
}
