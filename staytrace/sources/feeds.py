"""Raw location feeds: reading, parsing and quarantine.

A feed line is one tab-separated record ``mdn, start_time, county_id, longi, lati, bsid,
grid_id, biz_type, event_type, data_source``. Four feeds (``ddr``, ``dpi``, ``wcdr``,
``oidd``) deliver the same layout, one folder per day. Parsing is a single narrow
projection: no shuffle, no Python; the reason a line is unusable is computed in the same
pass so positions, rejects and usable lines all come from one scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staytrace.functions import grid
from staytrace.functions.times import sighting_times

FEEDS = ("ddr", "dpi", "wcdr", "oidd")
FEED_FIELDS = ("mdn", "start_time", "county_id", "longi", "lati", "bsid", "grid_id",
               "biz_type", "event_type", "data_source")
POSITION_COLUMNS = ("feed", "day_id") + FEED_FIELDS

DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?$"

# Parsed sighting times of a classified line (array of timestamp_ntz).
SEEN_TIMES = "seen_times"

# Reject reasons, in the order they are tested.
REASON_SHORT = "short"
REASON_NO_MDN = "no_mdn"
REASON_BAD_TIME = "bad_time"
REASON_BAD_GRID = "bad_grid"
REASONS = (REASON_SHORT, REASON_NO_MDN, REASON_BAD_TIME, REASON_BAD_GRID)

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("day_id", T.StringType()),
    T.StructField("line", T.StringType()),
])

POSITION_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("day_id", T.StringType()),
    T.StructField("mdn", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("county_id", T.StringType()),
    T.StructField("longi", T.DoubleType()),
    T.StructField("lati", T.DoubleType()),
    T.StructField("bsid", T.StringType()),
    T.StructField("grid_id", T.LongType()),
    T.StructField("biz_type", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("data_source", T.StringType()),
])


def read_feed_text(spark: SparkSession, root: str, day_ids: Iterable[str] | None = None,
                   feeds: Iterable[str] = FEEDS) -> DataFrame:
    """Read raw feed text folders laid out as ``root/<feed>/day_id=<yyyyMMdd>/``.

    Returns the ``feed_lines`` shape (feed, day_id, line). Only the requested days'
    folders are listed, so a day's run never scans other days.
    """
    frames = []
    for feed in feeds:
        if day_ids is None:
            paths = [f"{root}/{feed}"]
        else:
            paths = [f"{root}/{feed}/day_id={d}" for d in day_ids]
        df = (spark.read.option("basePath", f"{root}/{feed}").option("lineSep", "\n")
              .schema("value string, day_id string").text(paths))
        frames.append(df.select(F.lit(feed).alias("feed"), F.col("day_id"), F.col("value").alias("line")))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return; it is not part of the record."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def plain_decimal(text: Column) -> Column:
    """A plain decimal number as a double; null for other texts that casts accept, such as ``NaN`` or ``1d``."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def classify_feed_lines(feed_lines: DataFrame) -> DataFrame:
    """Parse every feed line and attach the first reason it cannot yield a stay point.

    Output columns: feed, day_id, line (as stored), any further input columns, the ten
    typed position fields, and ``reason`` (null for a usable line). Reasons are tested in order: ``short`` (fewer
    than 10 fields), ``no_mdn``, ``bad_time`` (empty or any item not a real
    ``yyyyMMddHHmmss``), ``bad_grid`` (empty, not all digits, bad level digit or last
    digit not 0).
    """
    text = strip_carriage_return(F.col("line"))
    fields = F.split(text, "\t", -1)
    extra = [c for c in feed_lines.columns if c not in ("feed", "day_id", "line")]
    staged = feed_lines.select("feed", "day_id", "line", *extra, fields.alias("_f"))
    raw = {name: F.get(F.col("_f"), i) for i, name in enumerate(FEED_FIELDS)}
    grid_text = raw["grid_id"]
    grid_id = F.when(grid_text.rlike("^[0-9]+$"), grid_text.try_cast("long"))
    parsed = F.struct(
        F.size("_f").alias("_n"),
        _empty_to_null(raw["mdn"]).alias("mdn"),
        _empty_to_null(raw["start_time"]).alias("start_time"),
        _empty_to_null(raw["county_id"]).alias("county_id"),
        plain_decimal(raw["longi"]).alias("longi"),
        plain_decimal(raw["lati"]).alias("lati"),
        _empty_to_null(raw["bsid"]).alias("bsid"),
        grid_id.alias("grid_id"),
        _empty_to_null(raw["biz_type"]).alias("biz_type"),
        _empty_to_null(raw["event_type"]).alias("event_type"),
        _empty_to_null(raw["data_source"]).alias("data_source"),
        # Each time item is parsed once; the array serves both the validity test and,
        # for usable lines, the stay bounds.
        sighting_times(_empty_to_null(raw["start_time"])).alias(SEEN_TIMES),
    )
    # The parse sits behind a generator (``inline`` of a one-row array): filters on the
    # reason stop above it, so the optimizer cannot inline the split and the time parsing
    # into each filter term and evaluate them again there.
    typed = staged.select("feed", "day_id", "line", *extra, F.inline(F.array(parsed)))
    times_ok = F.col("start_time").isNotNull() & F.forall(F.col(SEEN_TIMES), lambda t: t.isNotNull())
    reason = (F.when(F.col("_n") < 10, F.lit(REASON_SHORT))
              .when(F.col("mdn").isNull(), F.lit(REASON_NO_MDN))
              .when(~times_ok, F.lit(REASON_BAD_TIME))
              .when(F.col("grid_id").isNull() | ~grid.is_valid_cell_id(F.col("grid_id")), F.lit(REASON_BAD_GRID)))
    return typed.withColumn("reason", reason).drop("_n")


def positions_from(classified: DataFrame) -> DataFrame:
    """Well-formed lines (ten fields or more) as typed positions; repeats kept."""
    return classified.where(F.col("reason").isNull() | (F.col("reason") != REASON_SHORT)).select(*POSITION_COLUMNS)


def rejects_from(classified: DataFrame) -> DataFrame:
    """Every line that cannot yield a stay point, with its first reason."""
    return classified.where(F.col("reason").isNotNull()).select("feed", "day_id", "line", "reason")


def usable_from(classified: DataFrame, keep_times: bool = True) -> DataFrame:
    """Lines that pass all four tests, as typed positions (plus their parsed times)."""
    cols = POSITION_COLUMNS + ((SEEN_TIMES,) if keep_times else ())
    return classified.where(F.col("reason").isNull()).select(*cols)


def is_usable_position(mdn: Column, start_time: Column, grid_id: Column) -> Column:
    """The no_mdn, bad_time and bad_grid tests on already parsed position fields."""
    from staytrace.functions.times import all_times_valid
    return (mdn.isNotNull() & F.coalesce(all_times_valid(start_time), F.lit(False))
            & grid_id.isNotNull() & grid.is_valid_cell_id(grid_id))


def usable_positions(positions: DataFrame) -> DataFrame:
    """Stored positions that are usable lines (positions already exclude short lines)."""
    return positions.where(is_usable_position(F.col("mdn"), F.col("start_time"), F.col("grid_id")))


def parse_positions(feed_lines: DataFrame) -> DataFrame:
    """Positions of all well-formed lines (fields after the tenth ignored)."""
    return positions_from(classify_feed_lines(feed_lines))


def feed_line_rejects(feed_lines: DataFrame) -> DataFrame:
    return rejects_from(classify_feed_lines(feed_lines))


def usable_lines(feed_lines: DataFrame) -> DataFrame:
    return usable_from(classify_feed_lines(feed_lines))


# DuckDB SQL over the raw ``feed_lines`` table stating, independently of the Spark code,
# how lines are parsed and classified. Used by the tests as an oracle.
CLASSIFIED_LINES_SQL_CTE = r"""
split_lines AS (
    SELECT feed, day_id, line,
           string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
    FROM feed_lines
),
typed_lines AS (
    SELECT feed, day_id, line, len(f) AS n_fields,
           nullif(f[1], '') AS mdn, nullif(f[2], '') AS start_time, nullif(f[3], '') AS county_id,
           CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+([.][0-9]*)?') THEN TRY_CAST(f[4] AS DOUBLE) END AS longi,
           CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+([.][0-9]*)?') THEN TRY_CAST(f[5] AS DOUBLE) END AS lati,
           nullif(f[6], '') AS bsid,
           CASE WHEN regexp_full_match(coalesce(f[7], ''), '[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS grid_id,
           nullif(f[8], '') AS biz_type, nullif(f[9], '') AS event_type, nullif(f[10], '') AS data_source
    FROM split_lines
),
classified_lines AS (
    SELECT *,
           CASE WHEN n_fields < 10 THEN 'short'
                WHEN mdn IS NULL THEN 'no_mdn'
                WHEN start_time IS NULL OR NOT list_bool_and(list_transform(string_split(start_time, ','),
                     lambda x: regexp_full_match(x, '[0-9]{14}') AND try_strptime(x, '%Y%m%d%H%M%S') IS NOT NULL))
                     THEN 'bad_time'
                WHEN grid_id IS NULL OR ((grid_id % 100) // 10) NOT IN (1, 2, 4, 5, 6, 8, 9) OR grid_id % 10 <> 0
                     THEN 'bad_grid'
           END AS reason
    FROM typed_lines
),
positions AS (
    SELECT feed, day_id, mdn, start_time, county_id, longi, lati, bsid, grid_id, biz_type, event_type, data_source
    FROM classified_lines WHERE reason IS NULL OR reason <> 'short'
),
usable_lines AS (
    SELECT feed, day_id, mdn, start_time, county_id, longi, lati, bsid, grid_id, biz_type, event_type, data_source
    FROM classified_lines WHERE reason IS NULL
)
"""

POSITIONS_SQL = "WITH " + CLASSIFIED_LINES_SQL_CTE + " SELECT * FROM positions"
FEED_LINE_REJECTS_SQL = ("WITH " + CLASSIFIED_LINES_SQL_CTE +
                         " SELECT feed, day_id, line, reason FROM classified_lines WHERE reason IS NOT NULL")
