"""CSV files stored as numbered lines: ``file_id``, ``line_no``, ``line`` and any other columns.

Each file is parsed with its own header, so column order, case and padding may differ between files.
Lines may be out of order or duplicated. Parsing is per record rather than per file,
so even a very large file is distributed across partitions.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staygauge import settings
from staygauge.core.frames import add_optimization_barrier
from staygauge.core.joins import join_lookup
from staygauge.functions.parsing import (
    clean_field,
    parse_header,
    parse_number,
    split_fields,
    to_exact_int,
)
from staygauge.functions.values import finite_or_null

LINE_KEY = ("file_id", "line_no")


def is_header() -> Column:
    """Return whether a line is the first in its file."""
    return F.col("line_no") == 1


def is_record() -> Column:
    """Return whether a line follows the header and is not blank."""
    return F.expr("line_no > 1 and trim(line) != ''")


def stretch(lines: DataFrame) -> Column:
    """Return a line's chunk index within its file, with at most ``max_group_rows`` per chunk."""
    return F.expr(f"line_no div {settings.max_group_rows(lines.sparkSession)}")


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``has_header`` flag and column ``names``, if line 1 can be parsed."""
    candidates = lines.select(
        "file_id", F.when(is_header(), F.col("line")).alias("line")
    )
    first_lines = (
        candidates.distinct().groupBy("file_id").agg(F.max("line").alias("line"))
    )
    names = parse_header(F.col("line")).alias("names")
    return first_lines.select("file_id", F.isnotnull("line").alias("has_header"), names)


def missing_or_duplicate_columns(columns: Iterable[str]) -> Column:
    """Return a sorted array of the ``columns`` that are missing or duplicated in ``names``."""
    literals = ", ".join(f"'{name}'" for name in sorted(columns))
    return F.expr(
        f"filter(array({literals}), one -> size(filter(names, name -> name = one)) != 1)"
    )


def with_typed_fields(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add a typed column for each field of the ``text`` struct; invalid values become null."""
    numeric_columns = [name for name, dtype in types.items() if dtype != "string"]
    parsed = add_optimization_barrier(df).withColumns(
        {
            name: (
                parse_number(f"text.{name}")
                if name in numeric_columns
                else F.col(f"text.{name}")
            )
            for name in types
        }
    )
    return parsed.withColumns(
        {
            name: to_exact_int(name) if types[name] == "int" else finite_or_null(name)
            for name in numeric_columns
        }
    )


def _get_file_layouts(lines: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return header validity, field count and column positions for each file with a header."""
    headers = lines.filter(is_header()).select(
        "file_id", parse_header(F.col("line")).alias("names")
    )
    positions = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in columns
    )
    return headers.select(
        "file_id",
        (F.array_size(missing_or_duplicate_columns(columns)) == 0).alias("header_ok"),
        F.array_size("names").alias("n_names"),
        F.expr(f"array({positions})").alias("positions"),
    ).distinct()


def read_records(lines: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Deduplicate the records and parse the columns specified in ``types``.

    In addition to the columns of ``lines``, the result has:

    - ``has_header``: the file has a line 1;
    - ``header_ok``: the header contains each requested column exactly once;
    - ``well_formed``: the header is valid, and the record is valid CSV with the same field count;
    - ``text``: a struct of the requested fields as strings, null where missing;
    - one typed column per requested column, null where missing or invalid for its type;
    - ``well_typed``: the record is well-formed and every non-null field matches its type.
    """
    records = lines.filter(is_record()).distinct()
    with_layout = join_lookup(
        records, _get_file_layouts(lines, types), ["file_id"], stretch(lines), "left"
    )
    with_fields = with_layout.withColumn(
        "fields", F.when(F.col("header_ok"), split_fields(F.col("line")))
    )
    text_columns = [
        clean_field(f"get(fields, positions[{index}])").alias(name)
        for index, name in enumerate(types)
    ]
    projected = with_fields.select(
        *lines.columns,
        F.expr("header_ok is not null as has_header"),
        F.expr("header_ok is true as header_ok"),
        F.expr("(array_size(fields) = n_names) is true as well_formed"),
        F.struct(*text_columns).alias("text"),
    )
    type_checks = " and ".join(
        f"(text.{name} is null or {name} is not null)" for name in types
    )
    typed = with_typed_fields(projected, types).withColumn(
        "well_typed", F.expr(f"well_formed and {type_checks}")
    )
    return add_optimization_barrier(typed)
