"""Shared pieces of the reference SQL that states what the jobs return.

The statements run on DuckDB over the source tables registered as views under
their table names; tests compare each job's rows with them. These fragments
restate the normalisation and the address lookup in plain SQL.
"""

# access_log lines with their file day, masked network address and repaired key.
NORMALISED_LINES = r"""
norm AS (
  SELECT *,
    CAST(strptime(regexp_extract(source_file, 'log(\d{8})\.csv', 1), '%Y%m%d') AS DATE) AS day,
    CASE WHEN ip IS NOT NULL THEN substr(ip, 1, greatest(length(ip) - 4, 0)) || '.0' END AS ip_net,
    CASE WHEN cik IS NULL THEN NULL
         WHEN length(cik) - 2 > 7 THEN regexp_replace(split_part(accession, '-', 1), '^0+', '')
         ELSE substr(cik, 1, greatest(length(cik) - 2, 0)) END AS cik_norm
  FROM access_log
)"""

# IPv4 blocks as numeric ranges.
V4_BLOCKS = r"""
blk AS (
  SELECT network, geoname_id, n AS prefix_len,
         (a >> (32 - n)) << (32 - n) AS first_ip,
         ((a >> (32 - n)) << (32 - n)) + (CAST(1 AS BIGINT) << (32 - n)) - 1 AS last_ip
  FROM (
    SELECT network, geoname_id,
           TRY_CAST(regexp_extract(network, '^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})/(\d{1,2})$', 5) AS INTEGER) AS n,
           CASE WHEN regexp_matches(network, '^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})/(\d{1,2})$')
                 AND greatest(
                   CAST(regexp_extract(network, '^(\d{1,3})\.', 1) AS INTEGER),
                   CAST(regexp_extract(network, '^\d{1,3}\.(\d{1,3})\.', 1) AS INTEGER),
                   CAST(regexp_extract(network, '^\d{1,3}\.\d{1,3}\.(\d{1,3})\.', 1) AS INTEGER),
                   CAST(regexp_extract(network, '^\d{1,3}\.\d{1,3}\.\d{1,3}\.(\d{1,3})/', 1) AS INTEGER)) <= 255
                THEN CAST(regexp_extract(network, '^(\d{1,3})\.', 1) AS BIGINT) * 16777216
                   + CAST(regexp_extract(network, '^\d{1,3}\.(\d{1,3})\.', 1) AS BIGINT) * 65536
                   + CAST(regexp_extract(network, '^\d{1,3}\.\d{1,3}\.(\d{1,3})\.', 1) AS BIGINT) * 256
                   + CAST(regexp_extract(network, '^\d{1,3}\.\d{1,3}\.\d{1,3}\.(\d{1,3})/', 1) AS BIGINT)
           END AS a
    FROM geo_blocks) b
  WHERE a IS NOT NULL AND n <= 32
)"""


def address_value(col: str) -> str:
    """SQL for the unsigned value of a dotted IPv4 address in ``col`` (NULL when invalid)."""
    parts = [f"TRY_CAST(split_part({col}, '.', {i}) AS BIGINT)" for i in range(1, 5)]
    return (f"CASE WHEN regexp_matches({col}, '^\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}$') "
            f"AND greatest({', '.join(parts)}) <= 255 "
            f"THEN {parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]} END")


# Distinct addresses of the log resolved by longest prefix: (ip_net, valid, prefix_len, geoname_id).
LOCATED_ADDRESSES = r"""
addr AS (
  SELECT ip_net, """ + address_value("ip_net") + r""" AS ip_long
  FROM (SELECT DISTINCT ip_net FROM norm WHERE ip_net IS NOT NULL) d
),
hit AS (
  SELECT ip_net, max(prefix_len) AS prefix_len, arg_max_null(geoname_id, prefix_len) AS geoname_id
  FROM addr JOIN blk ON addr.ip_long BETWEEN blk.first_ip AND blk.last_ip
  GROUP BY ip_net
),
located AS (
  SELECT addr.ip_net, addr.ip_long IS NOT NULL AS valid, hit.prefix_len, hit.geoname_id
  FROM addr LEFT JOIN hit USING (ip_net)
)"""

# The fact over all file days: (date, cik, count, country_iso_code, geoname_id).
FACT = r"""
fact AS (
  SELECT n.day AS date, n.cik_norm AS cik, CAST(count(*) AS BIGINT) AS count,
         g.country_iso_code, l.geoname_id
  FROM norm n JOIN located l USING (ip_net) JOIN geo_locations g ON g.geoname_id = l.geoname_id
  WHERE n.ip_net IS NOT NULL AND n.cik_norm IS NOT NULL AND l.geoname_id IS NOT NULL
  GROUP BY n.day, n.cik_norm, l.geoname_id, g.country_iso_code
)"""

BASE_FACT = "WITH " + ",".join([NORMALISED_LINES, V4_BLOCKS, LOCATED_ADDRESSES, FACT])

# Default report parameters: the company with the most stored requests, over the stored period.
REPORT_PARAMS = r"""
params AS (
  SELECT (SELECT cik FROM access_counts GROUP BY cik ORDER BY sum(count) DESC, cik LIMIT 1) AS c,
         (SELECT min(date) FROM access_counts) AS s,
         (SELECT max(date) FROM access_counts) AS e
)"""
