"""Strict parsers for CSV fields, numbers and JSON. Malformed input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase field values that are treated as missing.
MISSING_TOKENS = ("", "na", "n/a", "nan", "null", "none")

_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?: *+"(?:[^"]++|"")*+" *+|[^",]*+)'
_VALID_CSV_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = r'\G *+"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+ *+,'

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_fields(line: Column) -> Column:
    """Split a CSV line and strip enclosing quotes. Return null for stray or unclosed quotes.

    Spark's own CSV parser silently repairs such lines, so they would never be quarantined.
    """
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_CSV_LINE), fields
    )


def parse_header(line: Column) -> Column:
    """Return trimmed, lowercase column names, or an empty array for a null or malformed header."""
    fields = split_fields(F.regexp_replace(line, "\\A\ufeff", ""))
    names = F.transform(
        fields, lambda field: F.lower(F.trim(F.replace(field, F.lit('""'), F.lit('"'))))
    )
    return F.coalesce(names, F.array())


def clean_field(field: str) -> Column:
    """Trim and unescape a ``split_fields`` element, given as SQL. Missing values become null."""
    return F.expr(
        f"""if(lower(trim({field})) in {MISSING_TOKENS}, null, trim(replace({field}, '""', '"')))"""
    )


def parse_number(name: str) -> Column:
    """Cast a string column to double if it is in decimal or scientific notation, else null."""
    return F.expr(f"if({name} rlike r'{_NUMBER}', double({name}), null)")


def to_exact_int(name: str) -> Column:
    """Cast a double column to int if it is a whole number that fits in 32 bits, else null."""
    is_int32 = (
        f"{name} = rint({name}) and {name} >= -2147483648 and {name} <= 2147483647"
    )
    return F.expr(f"if({is_int32}, int({name}), null)")


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse the text with ``schema``. Return null unless it is exactly one valid JSON object.

    ``from_json`` ignores anything after the first value. Wrapping the text as the first of two
    array elements makes trailing text a syntax error.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(",{}]"))
    parsed = F.from_json(wrapped, f"array<{schema}>", _STRICT_JSON)
    return F.get(
        F.flatten(F.filter(F.array(parsed), lambda items: F.array_size(items) == 2)), 0
    )
