"""Common table expressions that the ``*_sql`` modules are built from, in DuckDB's dialect.

They favour readability over scalability, and share no logic with the Spark code.
"""

from collections.abc import Iterable

from staygauge.schema import (
    CATEGORICAL_FEATURES,
    DECLARED_COLUMNS,
    FEATURES,
    DECLARED_NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
)

_FIELD = '( *"(?:[^"]|"")*" *|[^",]*)'


def for_each(columns: Iterable[str], template: str, separator: str = ", ") -> str:
    """Render the template for each column, replacing ``$`` with its name, and join the results."""
    return separator.join(template.replace("$", name) for name in columns)


def fold(expr: str) -> str:
    """Build SQL that trims and lower-cases a string, returning null if it is blank."""
    return f"nullif(lower(trim({expr}, ' ')), '')"


def real(expr: str) -> str:
    """Build SQL that casts a number to double, returning null if it is not finite."""
    return f"if(isfinite({expr}::double), {expr}::double, null)"


def parse_finite_number(expr: str) -> str:
    """Build SQL that parses an entire string as a finite number, returning null on failure."""
    matches = rf"regexp_full_match({expr}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"
    return f"if({matches}, {real(f'try_cast({expr} as double)')}, null)"


def has_columns_once(columns: Iterable[str]) -> str:
    """Build a predicate checking that ``names`` contains each column exactly once."""
    return (
        "(" + for_each(columns, "len([n for n in names if n = '$']) = 1", " and ") + ")"
    )


def csv(table: str) -> str:
    """Build the CSV parsing CTEs: ``files`` (headers), ``records`` and well-formed ``cells``."""
    return f"""
    split as (
        select *, case when regexp_full_match(bare, '{_FIELD}(?:,{_FIELD})*') then [
            trim(if(f like '"%', replace(f[2:-2], '""', '"'), f), ' ')
            for f in [trim(g, ' ') for g in regexp_extract_all(bare || ',', '{_FIELD},', 1)]
        ] end as fields
        from (select distinct *, if(line_no = 1 and line[1] = chr(65279), line[2:], line) as bare
              from {table})),
    files as (
        select file_id, coalesce([lower(f) for f in max(fields) filter (line_no = 1)], []) as names
        from split group by file_id),
    records as (
        select *, coalesce(len(fields) = len(names), false) as well_formed
        from split join files using (file_id) where line_no > 1 and trim(line, ' ') != ''),
    cells as (
        select *,
            if(lower(field) in ('', 'na', 'n/a', 'nan', 'null', 'none'), null, field) as text,
            {parse_finite_number("text")} as number,
            case when text is null or name in ('geography', 'gender') then true
                 when name in ('balance', 'estimatedsalary') then number is not null
                 else coalesce(try_cast(number as int) = number, false) end as typed
        from (select file_id, line_no, generate_subscripts(names, 1) as column_no,
                     unnest(names) as name, unnest(fields) as field
              from records where well_formed))"""


# ``exported``: well-formed records from exports whose header has each declared column once.
EXPORTED = f"""{csv("export_lines")},
    judged as (
        select *, name || case
            when text is null then ':missing'
            when not typed then ':type'
            when name = 'geography' and lower(text) not in ('france', 'germany', 'spain')
              or name = 'gender' and lower(text) not in ('female', 'male')
              or name in ('hascrcard', 'isactivemember', 'exited') and number not in (0, 1)
            then ':value' end as violation
        from cells join files using (file_id)
        where {has_columns_once(DECLARED_COLUMNS)} and name in {DECLARED_COLUMNS}),
    exported as (
        select file_id, line_no, bool_and(typed) as typed,
            list_sort([v for v in list(violation) if v is not null]) as violations,
            {for_each(CATEGORICAL_FEATURES, "max(text) filter (name = '$') as $")},
            {for_each(DECLARED_NUMERIC_COLUMNS, "max(number) filter (name = '$') as $")}
        from judged group by all)"""

# ``uploaded``: the uploaded records that can be scored.
UPLOADED = f"""{csv("upload_lines")},
    uploaded as (
        select file_id, line_no,
            {for_each(CATEGORICAL_FEATURES, "max(text) filter (name = '$') as $")},
            {for_each(NUMERIC_FEATURES, "max(number) filter (name = '$') as $")}
        from cells join files using (file_id) where {has_columns_once(FEATURES)} group by all
        having bool_and(name not in {NUMERIC_FEATURES} or text is null or number is not null))"""

# ``requests``: the deduplicated scoring requests, with a ``complete`` flag.
REQUESTS = f"""
    requests as (
        select distinct *, coalesce({for_each(FEATURES, "isfinite($::double)", " and ")}, false)
            as complete
        from score_requests)"""


def encoded(source: str, coded: bool = False, name: str = "encoded") -> str:
    """Build a CTE adding ``id`` and the ``raw_inputs`` and scaled ``inputs`` feature vectors."""
    geography = fold("geography::varchar")
    gender = fold("gender::varchar")
    if coded:
        country_cases = (
            "when '0' then 'france' when '1' then 'germany' when '2' then 'spain'"
        )
        geography = f"case {geography} {country_cases} else {geography} end"
        gender = f"case {gender} when '0' then 'female' when '1' then 'male' else {gender} end"
    return f"""
    {name} as materialized (
        select * exclude (slots), row_number() over () as id,
            [coalesce(case s.source_column
                when 'geography' then ({geography} = s.category)::double
                when 'gender' then ({gender} = s.category)::double
                {for_each(NUMERIC_FEATURES, "when '$' then " + real("$"), " ")}
             end, s.fill_value) for s in slots] as raw_inputs,
            [(z[1] - z[2].center) / z[2].spread for z in list_zip(raw_inputs, slots)] as inputs
        from {source}, (select list(f order by slot) as slots from saved_features f))"""


def probabilities(model: str) -> str:
    """Build ``p_<model>``: each encoded row's ``id`` and probability ``p`` from a saved model."""
    if model == "logistic":
        return """
    p_logistic as (
        select id, 1 / (1 + exp(-bias - list_dot_product(weights, inputs))) as p
        from encoded, saved_models where model = 'logistic')"""
    p = (
        "1 / (1 + exp(-max(bias) - sum(leaf_value)))"
        if model == "boosted"
        else "avg(leaf_value)"
    )
    return f"""
    p_{model} as (
        with recursive
        tree as (select bias, unnest(nodes, recursive := true) from saved_models
                 where model = '{model}'),
        walk as (
            select id, tree_no, node_no from encoded, tree where node_no = 0
            union all
            select id, tree_no, if(inputs[slot + 1] < threshold, low, high)
            from walk join tree using (tree_no, node_no) join encoded using (id) where slot >= 0)
        select id, {p} as p from walk join tree using (tree_no, node_no)
        where slot < 0 group by id)"""


def scored_cte(source: str, coded: bool = True) -> str:
    """Build ``scored``: ``source`` with the served model's probability, class and risk tier."""
    return f"""{encoded(source, coded)}, {probabilities("boosted")},
    scored as (
        select *, round(p, 4) as churn_probability, (p >= 0.3)::int as prediction,
            round(100 * p, 2) as churn_percent,
            case when churn_percent >= 70 then 'High' when churn_percent >= 40 then 'Medium'
                 else 'Low' end as risk_tier
        from encoded join p_boosted using (id))"""


def _extract_json_number(path: str, dtype: str) -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if dtype == "double" else "")
    value = f"try_cast(j ->> '{path}' as {dtype})"
    return f"if(json_type(j, '{path}') in ({json_types}) and isfinite({value}), {value}, null)"


_FRACTIONAL = ("creditscore", "age", "balance", "estimatedsalary")
_LOGGED_INPUTS = ", ".join(
    f"{_extract_json_number(f'$.input.{name}', 'double' if name in _FRACTIONAL else 'int')} as {name}"
    for name in FEATURES
)
ISO_TIME = r"\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{6})?"
_PREDICTION_LINE_PATTERN = (
    r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} INFO: Prediction: (.*)$"
)

# ``predictions``: the complete entries in the prediction log.
PREDICTIONS = f"""
    predictions as (
        select * from (
            select file_id, line_no, {_LOGGED_INPUTS},
                {_extract_json_number("$.prediction", "int")} as logged_prediction,
                {_extract_json_number("$.churn_probability", "double")} as logged_probability,
                if(regexp_full_match(j ->> 'timestamp', '{ISO_TIME}'),
                   try_cast(j ->> 'timestamp' as timestamp), null) as predicted_at
            from (select *, if(json_valid(payload), payload, null) as j
                  from (select distinct *, regexp_extract(line, '{_PREDICTION_LINE_PATTERN}', 1) as payload
                        from prediction_log)))
        where columns(*) is not null)"""

# ``customers``: the union of the train and test sets, labelled by ``dataset``.
CUSTOMERS = """
    customers as (
        select 'train' as dataset, * from train_customers
        union all select 'test', * from test_customers)"""
