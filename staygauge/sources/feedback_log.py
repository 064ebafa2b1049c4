"""The feedback text log, whose entries are ``<time> - <message>`` and may span lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staygauge.functions.times import ISO_TIME, format_utc, parse_utc
from staygauge.sources.csv_lines import LINE_KEY, stretch

_SEPARATOR = " - "


def _with_message_starts(lines: DataFrame) -> DataFrame:
    """Add the chunk index, plus ``written_at`` and ``start_no`` on lines that start a message."""
    written_at = parse_utc(F.regexp_extract("line", rf"\A({ISO_TIME}){_SEPARATOR}", 1))
    timestamped = lines.withColumns(
        {"stretch": stretch(lines), "written_at": written_at}
    )
    return timestamped.withColumn(
        "start_no", F.when(F.isnotnull("written_at"), F.col("line_no"))
    )


def read_messages(lines: DataFrame) -> DataFrame:
    """Return one row per message, with its continuation lines concatenated.

    Each line belongs to the nearest preceding message start. That start is found in the line's
    own chunk or forward-filled from earlier chunks, so no window spans all the lines of a file.
    """
    lines = lines.select(*LINE_KEY, "line")
    chunk_keys = ["file_id", "stretch"]
    chunk_window = Window.partitionBy("file_id").orderBy("stretch")
    last_starts = (
        _with_message_starts(lines)
        .groupBy(*chunk_keys)
        .agg(F.max("start_no").alias("start_no"))
    )
    previous_start_no = F.max("start_no").over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_starts = last_starts.select(
        *chunk_keys, previous_start_no.alias("carried_no")
    )

    line_window = (
        Window.partitionBy(*chunk_keys)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    message_text = F.substr("line", F.instr("line", _SEPARATOR) + len(_SEPARATOR))
    message_lines = (
        _with_message_starts(lines.distinct())
        .join(previous_starts, chunk_keys)
        .select(
            *LINE_KEY,
            "written_at",
            F.coalesce(F.max("start_no").over(line_window), "carried_no").alias(
                "message_no"
            ),
            F.when(F.isnull("written_at"), F.col("line"))
            .otherwise(message_text)
            .alias("text"),
        )
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))
    return (
        message_lines.filter(F.isnotnull("message_no"))
        .groupBy("file_id", "message_no")
        .agg(
            F.max("written_at").alias("written_at"),
            F.array_join(sorted_lines["text"], "\n").alias("message"),
            F.count("*").alias("n_lines"),
        )
        .withColumnRenamed("message_no", "line_no")
    )


def format_feedback_entry() -> Column:
    """Format ``written_at`` and ``message`` as a feedback log entry."""
    written_at = format_utc("written_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.concat(written_at, F.lit(_SEPARATOR), "message")
