"""Jobs over the stored tables: company lists, prices and landed payloads.

Every job takes the session and the folder holding the tables (one Parquet
file per table) and returns a DataFrame.  Jobs that write take an output
folder; without one they write under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.operators.joins import materialize
from tickertape.operators.series import DateLike, filter_period
from tickertape.plans import ingest as plan
from tickertape.session import job_dir
from tickertape.sources import company_lists as lists
from tickertape.sources import payloads as bars
from tickertape.sources.prices import clean_prices, read_written_prices, write_prices
from tickertape.sources.renames import normalize_symbols as normalize
from tickertape.sources.tables import read_table, spread


def load_company_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of every company list: ``list_id, requested_symbol, company_name``."""
    return lists.list_entries(read_table(spark, data_dir, "company_lists"))


def company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display name per requested ticker over all lists."""
    return lists.company_names(read_table(spark, data_dir, "company_lists"))


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily prices of the cached price file."""
    return clean_prices(read_table(spark, data_dir, "price_history"))


def normalize_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor ticker of every listed ticker, one rename hop."""
    return normalize(
        read_table(spark, data_dir, "company_lists"),
        read_table(spark, data_dir, "ticker_renames"),
    )


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed payloads that cannot be decoded, with the reason."""
    return bars.validate_payloads(spread(read_table(spark, data_dir, "bar_payloads")))


def decode_daily_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One row per daily bar of every accepted landed payload.

    The rejected rows go to ``<output_dir>/rejected_payloads`` (Parquet).
    """
    output_dir = output_dir or job_dir(spark, "decode_daily_bars", data_dir)
    return bars.bars_of(_decode(spark, data_dir, output_dir))


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed close per vendor ticker and day."""
    return bars.latest_bars(spread(read_table(spark, data_dir, "bar_payloads")))


def _decode(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """The landed payloads, decoded once; rejected ones are also written to the quarantine."""
    decoded = materialize(plan.decoded_payloads(spread(read_table(spark, data_dir, "bar_payloads"))))
    plan.quarantine(decoded).write.mode("overwrite").parquet(f"{output_dir}/rejected_payloads")
    return decoded


def ingest_payloads(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Decodes the landed payloads once, writes the quarantine and returns the latest bars.

    The rejected rows go to ``<output_dir>/rejected_payloads`` (Parquet).
    """
    return bars.latest_of_bars(bars.bars_of(_decode(spark, data_dir, output_dir)))


def build_price_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Writes the 2025 daily price table of every listed ticker and returns it.

    The table goes to ``<output_dir>/daily_prices`` as a CSV folder with a
    header (replacing earlier output); rejected payloads go to the
    quarantine.  The returned DataFrame reads the written folder back.
    """
    output_dir = output_dir or job_dir(spark, "build_price_table", data_dir)
    latest = ingest_payloads(spark, data_dir, output_dir)
    table = plan.price_table_from_bars(
        latest,
        read_table(spark, data_dir, "company_lists"),
        read_table(spark, data_dir, "ticker_renames"),
    )
    path = f"{output_dir}/daily_prices"
    write_prices(table, path)
    return read_written_prices(spark, path)


def upsert_payload_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merges the 2025 bars of the landed payloads into the cached price history.

    Every day the bars cover replaces the cached day of the same requested
    ticker.  The merged table is written to ``<output_dir>/prices`` (Parquet,
    replacing earlier output) and read back; a rerun writes the same table.
    """
    output_dir = output_dir or job_dir(spark, "upsert_payload_bars", data_dir)
    latest = ingest_payloads(spark, data_dir, output_dir)
    source = plan.price_table_from_bars(
        latest,
        read_table(spark, data_dir, "company_lists"),
        read_table(spark, data_dir, "ticker_renames"),
    )
    target = clean_prices(read_table(spark, data_dir, "price_history"))
    path = f"{output_dir}/prices"
    plan.upsert_prices(target, source).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reconcile_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: DateLike = plan.DOWNLOAD_START,
    end: DateLike = plan.DOWNLOAD_END,
) -> DataFrame:
    """Ticker-days on which cached prices and landed bars disagree, to read before merging them.

    Both cover the listed tickers inside ``[start, end]``.  Rejected payloads go to
    ``<output_dir>/rejected_payloads``.
    """
    output_dir = output_dir or job_dir(spark, "reconcile_prices", data_dir)
    company_lists = read_table(spark, data_dir, "company_lists")
    landed = plan.price_table_from_bars(
        ingest_payloads(spark, data_dir, output_dir), company_lists, read_table(spark, data_dir, "ticker_renames"), start, end
    )
    cached = filter_period(clean_prices(read_table(spark, data_dir, "price_history")), start, end)
    listed = company_lists.select(F.col("symbol").alias("requested_symbol"))
    return plan.price_differences(cached.join(listed, "requested_symbol", "left_semi"), landed)


def merged_prices(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """The cached price history merged with the landed 2025 bars (not written)."""
    latest = ingest_payloads(spark, data_dir, output_dir)
    source = plan.price_table_from_bars(
        latest,
        read_table(spark, data_dir, "company_lists"),
        read_table(spark, data_dir, "ticker_renames"),
    )
    target = clean_prices(read_table(spark, data_dir, "price_history"))
    return plan.upsert_prices(target, source)


__all__ = [
    "build_price_table",
    "company_names",
    "decode_daily_bars",
    "latest_bars",
    "load_company_list",
    "load_prices",
    "normalize_symbols",
    "reconcile_prices",
    "upsert_payload_bars",
    "validate_payloads",
]


# Reference SQL (DuckDB) stating what the jobs above return, over views named
# after the stored tables.  Tests compare the jobs with it.

CLEAN_PRICES_CTE = r"""
clean AS (
  SELECT symbol, requested_symbol, trade_date, close_price FROM (
    SELECT *, row_number() OVER (
             PARTITION BY requested_symbol, trade_date
             ORDER BY close_price DESC, symbol ASC) AS rn
    FROM (
      SELECT symbol, requested_symbol,
             CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) END AS trade_date,
             CASE WHEN regexp_full_match(close_price,
                         '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(close_price AS DOUBLE) END AS close_price
      FROM price_history) typed
    WHERE requested_symbol IS NOT NULL AND trade_date IS NOT NULL
      AND close_price IS NOT NULL AND NOT isnan(close_price)
      AND isfinite(close_price) AND close_price > 0) ranked
  WHERE rn = 1)
"""

COMPANY_NAMES_CTE = """
names AS (
  SELECT symbol AS requested_symbol, min(company_name) AS company_name
  FROM company_lists WHERE symbol IS NOT NULL GROUP BY symbol)
"""

LOAD_PRICES_SQL = f"WITH {CLEAN_PRICES_CTE} SELECT * FROM clean"

COMPANY_NAMES_SQL = f"WITH {COMPANY_NAMES_CTE} SELECT * FROM names"

LOAD_COMPANY_LIST_SQL = """
SELECT list_id, symbol AS requested_symbol, min(company_name) AS company_name
FROM company_lists WHERE symbol IS NOT NULL GROUP BY list_id, symbol
"""

NORMALIZE_SYMBOLS_SQL = """
SELECT s.requested_symbol, coalesce(r.new_symbol, s.requested_symbol) AS symbol
FROM (SELECT DISTINCT symbol AS requested_symbol FROM company_lists
      WHERE symbol IS NOT NULL) s
LEFT JOIN (SELECT DISTINCT old_symbol, new_symbol FROM ticker_renames) r
  ON r.old_symbol = s.requested_symbol
"""

_JSON_NUMBER = "('UBIGINT', 'BIGINT', 'DOUBLE')"

PAYLOADS_CTE = f"""
checked AS (
  SELECT symbol, CAST(landed_at AS TIMESTAMP) AS landed_at, body,
         CASE
           WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT'
             THEN 'not_json'
           WHEN json_extract(body, '$.results') IS NULL THEN NULL
           WHEN json_type(body, '$.results') <> 'ARRAY' THEN 'bad_bar'
           WHEN NOT coalesce(list_bool_and(list_transform(
                  json_extract(body, '$.results[*]'),
                  lambda e: coalesce(json_type(e, '$.t') IN {_JSON_NUMBER}, false)
                       AND coalesce(json_type(e, '$.c') IN {_JSON_NUMBER}, false))), true)
             THEN 'bad_bar'
         END AS reason
  FROM bar_payloads),
bars AS (
  SELECT symbol, landed_at,
         DATE '1970-01-01' + CAST(floor(CAST(json_extract(e, '$.t') AS DOUBLE) / 86400000) AS INTEGER)
           AS trade_date,
         CAST(json_extract(e, '$.c') AS DOUBLE) AS close_price
  FROM (SELECT symbol, landed_at, unnest(json_extract(body, '$.results[*]')) AS e
        FROM checked WHERE reason IS NULL AND json_extract(body, '$.results') IS NOT NULL) x)
"""

VALIDATE_PAYLOADS_SQL = f"""
WITH {PAYLOADS_CTE}
SELECT symbol, landed_at, reason FROM checked WHERE reason IS NOT NULL
"""

DECODE_DAILY_BARS_SQL = f"WITH {PAYLOADS_CTE} SELECT * FROM bars"

LATEST_BARS_SQL = f"""
WITH {PAYLOADS_CTE}
SELECT symbol, trade_date, close_price, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                               ORDER BY landed_at DESC, close_price DESC) AS rn
  FROM bars
  WHERE close_price > 0 AND NOT isnan(close_price) AND isfinite(close_price)) r
WHERE rn = 1
"""

# The 2025 price table built from landed payloads, as a CTE named ``clean`` so
# that the report SQL can run on it in place of the cached prices.
BUILD_PRICE_TABLE_CTE = f"""
clean AS (
  WITH {PAYLOADS_CTE},
  latest AS (
    SELECT symbol, trade_date, close_price FROM (
      SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                                   ORDER BY landed_at DESC, close_price DESC) AS rn
      FROM bars
      WHERE close_price > 0 AND NOT isnan(close_price) AND isfinite(close_price)) r
    WHERE rn = 1),
  wanted AS ({NORMALIZE_SYMBOLS_SQL})
  SELECT l.symbol, w.requested_symbol, l.trade_date, l.close_price
  FROM latest l JOIN wanted w ON l.symbol = w.symbol
  WHERE l.trade_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
"""

BUILD_PRICE_TABLE_SQL = f"WITH {BUILD_PRICE_TABLE_CTE} SELECT * FROM clean"

UPSERT_PAYLOAD_BARS_SQL = f"""
WITH {CLEAN_PRICES_CTE}, {BUILD_PRICE_TABLE_CTE.replace("clean AS (", "source AS (", 1)}
SELECT * FROM source
UNION ALL
SELECT c.* FROM clean c ANTI JOIN source s USING (requested_symbol, trade_date)
"""

RECONCILE_PRICES_SQL = f"""
WITH {CLEAN_PRICES_CTE}, {BUILD_PRICE_TABLE_CTE.replace("clean AS (", "landed AS (", 1)},
cached AS (
  SELECT * FROM clean WHERE trade_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    AND requested_symbol IN (SELECT symbol FROM company_lists WHERE symbol IS NOT NULL))
SELECT requested_symbol, trade_date, 'only_cached' AS difference, close_price AS cached_close,
       CAST(NULL AS DOUBLE) AS landed_close
FROM cached ANTI JOIN landed USING (requested_symbol, trade_date)
UNION ALL
SELECT requested_symbol, trade_date, 'only_landed', NULL, close_price
FROM landed ANTI JOIN cached USING (requested_symbol, trade_date)
UNION ALL
SELECT c.requested_symbol, c.trade_date, 'different_close', c.close_price, l.close_price
FROM cached c JOIN landed l USING (requested_symbol, trade_date) WHERE c.close_price <> l.close_price
"""
