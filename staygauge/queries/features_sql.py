"""DuckDB reference SQL for the exact queries in ``queries.features``."""

from staygauge.queries.shared_sql import (
    CUSTOMERS,
    REQUESTS,
    encoded,
    fold,
    for_each,
    real,
)
from staygauge.schema import CATEGORICAL_FEATURES, CODES, FEATURES, NUMERIC_FEATURES

_SAVED_INPUTS = [
    *[
        f"cat__{name}_{category}"
        for name, labels in CODES.items()
        for category in labels
    ],
    *[f"num__{name}" for name in NUMERIC_FEATURES],
]
_MODE = "(select $ from train where $ is not null group by $ order by count(*) desc, $ limit 1)"
_CATEGORY_ROWS = (
    "select distinct 'cat__$_' || $ as feature, '$' as source_column, $ as category, "
    f"($ = {_MODE})::double as fill_value, 0::double as center, 1::double as spread "
    "from train where $ is not null"
)
_NUMERIC_ROW = (
    "select 'num__$', '$', '', (select median($) from train), avg($), "
    "if(min($) = max($), 1, stddev_pop($)) from filled where dataset = 'train' having count($) > 0"
)

_FITTED = f"""{CUSTOMERS},
cleaned as (
    select * replace ({for_each(CATEGORICAL_FEATURES, fold("$") + " as $")},
                      {for_each(NUMERIC_FEATURES, real("$") + " as $")})
    from customers),
train as (select * from cleaned where dataset = 'train'),
filled as (
    select * replace (
            {for_each(CATEGORICAL_FEATURES, f"coalesce(c.$, {_MODE}) as $")},
            {for_each(NUMERIC_FEATURES, "coalesce(c.$, (select median($) from train)) as $")}),
        {for_each(FEATURES, "(c.$ is null)::int", " + ")} as n_missing
    from cleaned c),
fitted as (
    select feature,
        row_number() over (order by list_position({[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES]},
                                                  source_column), category)::int - 1 as slot,
        * exclude (feature)
    from ({for_each(CATEGORICAL_FEATURES, _CATEGORY_ROWS, " union all ")} union all
          {for_each(NUMERIC_FEATURES, _NUMERIC_ROW, " union all ")}))"""

FIT_PREPROCESSOR = f"with {_FITTED} select * from fitted"

IMPUTE_MISSING_VALUES = f"with {_FITTED} select * from filled"

TRANSFORM_FEATURES = f"""
with {_FITTED}
select dataset, rownumber, coalesce([
    (case s.source_column
        {for_each(CATEGORICAL_FEATURES, "when '$' then ($ = s.category)::double", " ")}
        {for_each(NUMERIC_FEATURES, "when '$' then $", " ")}
     end - s.center) / s.spread for s in slots], []) as features, exited
from filled, (select list(f order by slot) as slots from fitted f)
"""

APPLY_SAVED_PREPROCESSOR = f"""
with {REQUESTS}, {encoded("requests", coded=True)}
select request_id,
    {", ".join(f"inputs[{index}] as {name}" for index, name in enumerate(_SAVED_INPUTS, 1))}
from encoded
"""
