"""Parsing and formatting prediction lines in the scoring service's text log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staygauge.core.frames import add_optimization_barrier, to_ddl
from staygauge.functions.parsing import parse_json_object
from staygauge.functions.times import format_utc, parse_utc
from staygauge.functions.values import all_finite
from staygauge.schema import FEATURES, REQUEST_TYPES
from staygauge.sources.csv_lines import LINE_KEY

# A prediction line consists of a timestamp, this marker and one JSON object.
_MARKER = " INFO: Prediction: "
_LOG_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"
_LOG_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}"
)
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_ENTRY_SCHEMA = (
    f"struct<input struct<{to_ddl(REQUEST_TYPES)}>, "
    "prediction int, churn_probability double, timestamp string>"
)
_ENTRY_COLUMNS = ("predicted_at", "input", "prediction", "churn_probability")


def parse_entries(lines: DataFrame) -> DataFrame:
    """Deduplicate and parse the log lines that contain the prediction marker.

    ``is_whole`` flags entries with all fields present and valid; only malformed ones keep ``line``.
    """
    prediction_lines = (
        lines.filter(F.col("line").contains(_MARKER))
        .select(*LINE_KEY, "line")
        .distinct()
    )
    payload = F.when(
        F.col("line").rlike(rf"\A{_LOG_TIMESTAMP_PATTERN}{_MARKER}"),
        F.substr("line", F.lit(len(_LOG_TIMESTAMP_FORMAT + _MARKER) + 1)),
    )
    parsed = prediction_lines.select(
        "*", F.inline(F.array(parse_json_object(payload, _ENTRY_SCHEMA)))
    )
    numeric_columns = [
        "prediction",
        "churn_probability",
        *[f"input.{name}" for name in FEATURES],
    ]
    validated = parsed.withColumn(
        "predicted_at", parse_utc(F.col("timestamp"))
    ).withColumn("is_whole", F.isnotnull("predicted_at") & all_finite(numeric_columns))
    return add_optimization_barrier(validated).select(
        *LINE_KEY,
        *_ENTRY_COLUMNS,
        "is_whole",
        F.expr("if(is_whole, null, line) as line"),
    )


def get_complete_entries(entries: DataFrame) -> DataFrame:
    """Return the complete, typed predictions from the output of ``parse_entries``."""
    return entries.filter("is_whole").select(*LINE_KEY, *_ENTRY_COLUMNS)


def get_malformed_entries(entries: DataFrame) -> DataFrame:
    """Return malformed entries as raw text with their log timestamp, defaulting to the epoch."""
    timestamp = parse_utc(F.expr("replace(left(line, 19), ' ', 'T')"))
    logged_at = F.coalesce(timestamp, F.timestamp_seconds(F.lit(0))).alias("logged_at")
    return entries.filter("not is_whole").select(*LINE_KEY, logged_at, "line")


def read_predictions(lines: DataFrame) -> DataFrame:
    """Read typed predictions from a log, skipping warnings, tracebacks and malformed entries."""
    return get_complete_entries(parse_entries(lines))


def format_prediction_line(time_column: str) -> Column:
    """Format ``input``, ``prediction`` and ``churn_probability`` as a prediction log line."""
    timestamp = format_utc(time_column, _TIME_FORMAT).alias("timestamp")
    entry = F.struct("input", "prediction", "churn_probability", timestamp)
    return F.concat(
        format_utc(time_column, _LOG_TIMESTAMP_FORMAT), F.lit(_MARKER), F.to_json(entry)
    )
