"""Data quality checks for raw CSV files: headers, field types and record-level rules."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staygauge.core.frames import add_optimization_barrier
from staygauge.functions.parsing import clean_field, parse_number, split_fields
from staygauge.functions.values import finite_or_null, matching_names
from staygauge.schema import (
    ALLOWED_VALUES,
    CATEGORICAL_FEATURES,
    DECLARED_COLUMNS,
    IDENTIFIERS,
    DECLARED_NUMERIC_COLUMNS,
)
from staygauge.sources.csv_lines import (
    LINE_KEY,
    file_headers,
    is_header,
    is_record,
    missing_or_duplicate_columns,
    read_records,
)


def _data_column_names() -> Column:
    return F.filter("names", lambda name: ~name.isin(*IDENTIFIERS))


def _sorted_difference(left: Column, right: Column) -> Column:
    return F.sort_array(F.array_except(left, right))


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the declared columns, ignoring identifier columns."""
    headers = file_headers(lines).withColumn("names", _data_column_names())
    names = F.col("names")
    declared = F.lit(list(DECLARED_COLUMNS))
    missing = _sorted_difference(declared, names)
    duplicates = F.filter(
        names, lambda name, index: F.array_position(names, name) <= index
    )
    return headers.select(
        "file_id",
        F.array_size(names).alias("n_columns"),
        missing.alias("absent_columns"),
        _sorted_difference(names, declared).alias("extra_columns"),
        F.sort_array(F.array_distinct(duplicates)).alias("clashing_columns"),
        (F.array_size(names) == len(DECLARED_COLUMNS)).alias("count_ok"),
        (F.array_size(missing) == 0).alias("required_ok"),
    )


def refused_files(lines: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return files whose header omits or duplicates any of ``columns``, listing those columns."""
    header_errors = file_headers(lines).withColumn(
        "faults", missing_or_duplicate_columns(columns)
    )
    return header_errors.filter("array_size(faults) > 0").selectExpr(
        "file_id",
        "array_except(faults, names) as absent_columns",
        "array_intersect(faults, names) as clashing_columns",
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer a type for each file and column position from the well-formed records.

    Records are aggregated by field count first, so only the small aggregate is joined to headers.
    """
    records = lines.filter(is_record()).select(*LINE_KEY, "line").distinct()
    split_records = records.select(
        "file_id", split_fields(F.col("line")).alias("fields")
    )
    fields = (
        add_optimization_barrier(split_records)
        .withColumn("n_fields", F.array_size("fields"))
        .select(
            "file_id", "n_fields", F.posexplode("fields").alias("position", "field")
        )
        .withColumn("text", clean_field("field"))
        .withColumn("number", parse_number("text"))
    )
    join_keys = ["file_id", "n_fields", "position"]
    column_stats = fields.groupBy(*join_keys).agg(
        F.count_if(F.isnull("text")).alias("n_missing"),
        F.bool_and(F.col("text").rlike(r"\A[+-]?[0-9]+\z")).alias("only_digits"),
        F.bool_and(F.isnull("text") | F.isnotnull(finite_or_null("number"))).alias(
            "only_numbers"
        ),
    )
    header_columns = file_headers(lines.filter(is_header())).selectExpr(
        "file_id",
        "array_size(names) as n_fields",
        "posexplode(names) as (position, column_name)",
    )
    inferred_type = (
        F.when((F.col("n_missing") == 0) & F.col("only_digits"), "int")
        .when(F.col("only_numbers"), "float")
        .otherwise("text")
    )
    return column_stats.join(header_columns, join_keys).select(
        "file_id",
        (F.col("position") + 1).alias("column_no"),
        "column_name",
        "n_missing",
        inferred_type.alias("inferred_type"),
        F.when(inferred_type == "text", "categorical")
        .otherwise("numeric")
        .alias("treated_as"),
    )


def check_type_conformance(records: DataFrame) -> DataFrame:
    """Count the fields that fail to parse as the declared type, per file and numeric column."""
    column_structs = ", ".join(
        f"named_struct('column_name', '{name}', 'is_missing', text.{name} is null, "
        f"'misfit', if({name} is null, text.{name}, null))"
        for name in DECLARED_NUMERIC_COLUMNS
    )
    # Nearly all fields are valid, so pre-aggregating leaves few rows for the slower string min().
    field_counts = (
        records.filter("well_formed")
        .selectExpr("file_id", f"inline(array({column_structs}))")
        .groupBy("file_id", "column_name", "is_missing", "misfit")
        .count()
        .withColumn("number", parse_number("misfit"))
    )

    def count_fields_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_number = F.isnotnull(finite_or_null("number"))
    return field_counts.groupBy("file_id", "column_name").agg(
        F.sum("count").alias("n_fields"),
        count_fields_where(F.col("is_missing")).alias("n_missing"),
        count_fields_where(F.isnotnull("misfit") & ~is_number).alias("n_not_number"),
        count_fields_where(is_number).alias("n_not_int"),
        F.min("misfit").alias("example"),
        (F.count("misfit") == 0).alias("ok"),
    )


def _violation_sql(name: str, strict: bool) -> str:
    """Build a SQL expression naming the rule that a column violates, or null if it is valid."""
    rules = {"type": f"text.{name} is not null and {name} is null"}
    if strict:
        rules["missing"] = f"text.{name} is null"
    if strict and name in ALLOWED_VALUES:
        value = f"lower({name})" if name in CATEGORICAL_FEATURES else name
        rules["value"] = f"{value} not in {ALLOWED_VALUES[name]}"
    cases = " ".join(
        f"when {condition} then '{name}:{rule}'" for rule, condition in rules.items()
    )
    return f"case {cases} end"


def with_violations(records: DataFrame, strict: bool) -> DataFrame:
    """Replace the parsing metadata from ``read_records`` with a sorted ``violations`` array.

    Headers, record structure and types are always checked. ``strict`` also flags missing and
    disallowed values. Only records with violations keep their raw ``line``.
    """
    columns = sorted(records.schema["text"].dataType.names)
    column_checks = ", ".join(_violation_sql(name, strict) for name in columns)
    violations = F.expr(
        "case when not header_ok then array('header') when not well_formed then array('malformed') "
        f"else array_compact(array({column_checks})) end"
    )
    checked = records.withColumn("violations", violations).drop(
        "text", "well_formed", "well_typed"
    )
    return add_optimization_barrier(checked).withColumn(
        "line", F.when(~is_clean(), F.col("line"))
    )


def is_clean() -> Column:
    """Return whether a checked record has no violations."""
    return F.array_size("violations") == 0


def get_quarantined_records(checked: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the raw line and violations of each record that failed validation."""
    return checked.filter(~is_clean()).select(
        *LINE_KEY, *extra_cols, "line", "violations"
    )


def verdict(errors_col: str) -> Column:
    """Return 'valid' if the array column is empty, otherwise 'invalid'."""
    return F.when(F.array_size(errors_col) == 0, "valid").otherwise("invalid")


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each export's record count, failed file-level checks and validation status."""
    any_missing = " or ".join(f"text.{name} is null" for name in DECLARED_COLUMNS)
    file_stats = (
        read_records(lines, dict.fromkeys(DECLARED_COLUMNS, "string"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_records"),
            F.expr("bool_or(header_ok and not well_formed) as has_malformed"),
            F.expr(f"bool_or(well_formed and ({any_missing})) as has_gaps"),
        )
    )
    failed = matching_names(
        {
            "column_count": F.array_size(_data_column_names()) != len(DECLARED_COLUMNS),
            "malformed": F.col("has_malformed"),
            "missing_values": F.col("has_gaps"),
            "required_columns": F.array_size(
                missing_or_duplicate_columns(DECLARED_COLUMNS)
            )
            > 0,
        }
    )
    return (
        file_headers(lines)
        .join(file_stats, "file_id", "left")
        .select(
            "file_id",
            F.zeroifnull("n_records").alias("n_records"),
            failed.alias("failed"),
        )
        .withColumn("verdict", verdict("failed"))
    )
