"""Parsing URL-encoded submissions of the scoring form."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staygauge.core.frames import add_optimization_barrier
from staygauge.functions.values import matching_names
from staygauge.schema import FEATURES, FORM_NAMES, REQUEST_TYPES
from staygauge.sources.csv_lines import with_typed_fields

_NAME_WITHOUT_VALUE = r"(&[^&=]++)(?!=)"
_BROKEN_ESCAPE = r"%(?![0-9A-Fa-f]{2})"


def _last_value(field_name: str) -> Column:
    """Return the last value of a form field, still URL-encoded, or null if it is missing."""
    marker = f"'&{field_name}='"
    suffix = f"substring_index(pieces, {marker}, -1)"
    return F.expr(
        f"if(contains(pieces, {marker}), substring_index({suffix}, '&', 1), null)"
    )


def _url_decode(name: str) -> Column:
    return F.expr(
        f"if({name} rlike r'{_BROKEN_ESCAPE}', null, trim(try_url_decode({name})))"
    )


def parse_forms(posts: DataFrame) -> DataFrame:
    """Parse ``body`` into the ten typed feature columns and add ``bad_fields``.

    ``bad_fields`` lists the form fields that are missing, empty or invalid for their type.
    """
    normalized_body = F.regexp_replace(
        F.concat(F.lit("&"), "body"), _NAME_WITHOUT_VALUE, "$1="
    )
    encoded = posts.withColumn("pieces", normalized_body).withColumns(
        {name: _last_value(FORM_NAMES[name]) for name in FEATURES}
    )
    text = F.struct(*[_url_decode(name).alias(name) for name in FEATURES])
    typed = with_typed_fields(
        encoded.select(*posts.columns, text.alias("text")), REQUEST_TYPES
    )
    bad_fields = F.sort_array(
        matching_names({FORM_NAMES[name]: F.isnull(name) for name in FEATURES})
    )
    return add_optimization_barrier(
        typed.drop("text").withColumn("bad_fields", bad_fields)
    )
