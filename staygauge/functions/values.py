"""Column expressions for missing values, completeness and label checks, and category decoding."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from staygauge.schema import CATEGORICAL_FEATURES, CODES, FEATURES, LABEL


def folded(name: str) -> Column:
    """Trim and lowercase the string column. Blank values become null."""
    return F.expr(f"nullif(lower(trim({name})), '')")


def finite_or_null(name: str) -> Column:
    """Cast the numeric column to double. NaN and infinite values become null."""
    return F.expr(f"if(abs(double({name})) < double('inf'), double({name}), null)")


def normalize_value(name: str) -> Column:
    """Normalize a typed customer column for comparison. Missing values become null."""
    return folded(name) if name in CATEGORICAL_FEATURES else finite_or_null(name)


def is_labelled(name: str = LABEL) -> Column:
    """Check whether the label is 0 or 1."""
    return F.col(name).isin(0, 1)


def all_finite(names: Iterable[str]) -> Column:
    """Check that none of the numeric columns is null, NaN or infinite. Never returns null."""
    predicate = " and ".join(f"abs(double({name})) < double('inf')" for name in names)
    return F.expr(f"({predicate}) is true")


def is_complete() -> Column:
    """Check whether an encoded request has all ten features."""
    return all_finite(FEATURES)


def decoded(name: str) -> Column:
    """Map the column's code (a number or digit string) to its category, or null if unknown."""
    cases = " ".join(
        f"when '{code}' then '{label}'" for code, label in enumerate(CODES[name])
    )
    return F.expr(f"case string({name}) {cases} end")


def category_of_code(name: str) -> Column:
    """Decode the column. Unknown codes become ``code:<number>``, a category unseen by any model."""
    return F.coalesce(decoded(name), F.expr(f"concat('code:', string({name}))"))


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in conditions.items()])
    )


def constant_array(
    values: Iterable[float | str], element_type: str = "double"
) -> Column:
    """Build a constant array from one literal; ``lit`` would create an expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
