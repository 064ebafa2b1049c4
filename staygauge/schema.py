"""The customer record schema and column validation helpers."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

# The ten features in their fixed order, then the label, with their declared types.
DECLARED_TYPES = {
    "creditscore": "int",
    "geography": "string",
    "gender": "string",
    "age": "int",
    "tenure": "int",
    "balance": "double",
    "numofproducts": "int",
    "hascrcard": "int",
    "isactivemember": "int",
    "estimatedsalary": "double",
    "exited": "int",
}
LABEL = "exited"
DECLARED_COLUMNS = tuple(DECLARED_TYPES)
FEATURES = tuple(name for name in DECLARED_COLUMNS if name != LABEL)
CATEGORICAL_FEATURES = tuple(
    name for name in DECLARED_COLUMNS if DECLARED_TYPES[name] == "string"
)
DECLARED_NUMERIC_COLUMNS = tuple(
    name for name in DECLARED_COLUMNS if name not in CATEGORICAL_FEATURES
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)

# Columns that identify a customer and must never be used as model inputs.
IDENTIFIERS = ("rownumber", "customerid", "surname")

# Values allowed in training data. Categories are trimmed and lower-cased before comparison.
ALLOWED_VALUES = {
    "geography": ("france", "germany", "spain"),
    "gender": ("female", "male"),
    "hascrcard": (0, 1),
    "isactivemember": (0, 1),
    "exited": (0, 1),
}

# Scoring clients encode a category as its index in these lists.
CODES = {
    "geography": ("france", "germany", "spain"),
    "gender": ("female", "male"),
}

# Scoring requests use category codes, and allow fractional credit scores and ages.
REQUEST_TYPES = {name: DECLARED_TYPES[name] for name in FEATURES} | {
    "creditscore": "double",
    "geography": "int",
    "gender": "int",
    "age": "double",
}

# Uploads accept codes or names for categorical features, and any number for numeric features.
UPLOAD_TYPES = {
    name: "string" if name in CATEGORICAL_FEATURES else "double" for name in FEATURES
}

# Field names of the scoring form.
FORM_NAMES = {
    "creditscore": "CreditScore",
    "geography": "Geography",
    "gender": "Gender",
    "age": "Age",
    "tenure": "Tenure",
    "balance": "Balance",
    "numofproducts": "NumOfProducts",
    "hascrcard": "HasCrCard",
    "isactivemember": "IsActiveMember",
    "estimatedsalary": "EstimatedSalary",
}

# Minimum and maximum values that the scoring form accepts.
FORM_RANGES = {
    "creditscore": (300, 850),
    "geography": (0, 2),
    "gender": (0, 1),
    "age": (18, 92),
    "tenure": (0, 10),
    "balance": (0, 250000),
    "numofproducts": (1, 4),
    "hascrcard": (0, 1),
    "isactivemember": (0, 1),
    "estimatedsalary": (11, 200000),
}

# Classifier families, as named in the score, run and saved model tables.
FAMILIES = ("forest", "tree", "logistic", "boosted")
TREE_FAMILIES = ("forest", "tree", "boosted")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case the column names, raising ``ValueError`` on duplicates."""
    names = [name.strip().lower() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Columns named more than once: {', '.join(duplicates)}")
    return df.toDF(*names)


def drop_identifiers(df: DataFrame) -> DataFrame:
    """Normalise the column names and drop any identifier columns."""
    return normalize_columns(df).drop(*IDENTIFIERS)


def absent_columns(
    df: DataFrame, required: Iterable[str] = DECLARED_COLUMNS
) -> list[str]:
    """Return the required columns missing from ``df``, sorted by name."""
    return sorted(set(required) - {name.lower() for name in df.columns})


def require_columns(df: DataFrame, required: Iterable[str] = DECLARED_COLUMNS) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``df``."""
    missing = absent_columns(df, required)
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")


def split_columns_by_type(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the string column names and the numeric column names, ignoring other types."""
    fields = df.schema.fields
    return (
        [field.name for field in fields if isinstance(field.dataType, StringType)],
        [field.name for field in fields if isinstance(field.dataType, NumericType)],
    )
