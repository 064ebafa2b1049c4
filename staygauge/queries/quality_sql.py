"""DuckDB reference SQL for ``queries.quality``."""

from staygauge.queries.drift_sql import drift_report
from staygauge.queries.shared_sql import CUSTOMERS, fold, for_each, real
from staygauge.schema import (
    CATEGORICAL_FEATURES,
    DECLARED_COLUMNS,
    FORM_RANGES,
    DECLARED_NUMERIC_COLUMNS,
)

_DATASETS = "(values ('train'), ('test')) sets (dataset)"
_CELL = "select dataset, '$' as column_name, $ is null as is_null, {} is null as gap from customers"
_RANGE_CHECK_ROWS = " union all ".join(
    f"select distinct request_id, '{name}' as name, {real(name)} as v, {low} as lo, {high} as hi "
    "from score_requests"
    for name, (low, high) in FORM_RANGES.items()
)

MISSING_VALUE_RATIOS = f"""
with {CUSTOMERS},
cells as (
    {for_each(CATEGORICAL_FEATURES, _CELL.format(fold("$")), " union all ")} union all
    {for_each(DECLARED_NUMERIC_COLUMNS, _CELL.format(real("$")), " union all ")})
select dataset, column_name, count(gap) as n_rows, count(*) filter (is_null) as n_null,
    count(*) filter (gap) as n_missing, avg(gap::int) as ratio, n_missing = 0 as ok
from (select dataset, unnest({list(DECLARED_COLUMNS)}) as column_name from {_DATASETS})
left join cells using (dataset, column_name)
group by dataset, column_name
"""


def _validation_sql(columns: list[str], max_ratio: float, drift_level: float) -> str:
    return f"""
with stored as (
    select 'train' as dataset, list(column_name) as names from (describe train_customers)
    union all select 'test', list(column_name) from (describe test_customers)),
faults as (
    select dataset, 'required_columns' as check_name,
        [c for c in {columns} if not list_contains(names, c)] as found
    from stored
    union all
    select dataset, 'missing_values', list(column_name) filter (n_missing > n_rows * {max_ratio})
    from ({MISSING_VALUE_RATIOS}) group by dataset
    union all
    select 'both', 'drift', list(column_name) filter (drifted) from ({drift_report(drift_level)})),
checks as (
    select dataset, check_name, coalesce(found, []) = [] as ok,
        list_sort(coalesce(found, [])) as offenders
    from faults
    union all
    select dataset, 'column_count', len([n for n in names if n != 'rownumber']) = {len(columns)}, []
    from stored)
select * from checks union all select 'both', 'overall', bool_and(ok), [] from checks
"""


VALIDATE_TRAIN_TEST = _validation_sql(list(DECLARED_COLUMNS), 0, 0.05)

_EDITED_COLUMNS = [name for name in DECLARED_COLUMNS if name != "tenure"] + [
    "branch",
    "region",
]
VALIDATE_BY_SCHEMA_FILE = f"""
select 'standard' as schema_name, * from ({VALIDATE_TRAIN_TEST})
union all select 'lenient', * from ({_validation_sql(list(DECLARED_COLUMNS), 0.05, 0)})
union all select 'edited', * from ({_validation_sql(_EDITED_COLUMNS, 0.012, 0.001)})
"""

ALLOWED_VALUE_VIOLATIONS = f"""
with {CUSTOMERS},
cells as (
    select dataset, rownumber,
        unnest(['geography', 'gender', 'hascrcard', 'isactivemember', 'exited']) as column_name,
        unnest([{fold("geography")}, {fold("gender")}, hascrcard::varchar,
                isactivemember::varchar, exited::varchar]) as bad_value,
        unnest([['france', 'germany', 'spain'], ['female', 'male'], ['0', '1'], ['0', '1'],
                ['0', '1']]) as allowed
    from customers)
select dataset, column_name, bad_value, count(*) as n_rows, min(rownumber) as first_rownumber
from cells where not list_contains(allowed, bad_value) group by all
"""

CLASS_DISTRIBUTION = f"""
with {CUSTOMERS}
select dataset, exited, count(rownumber) as n_rows,
    100 * n_rows / nullif(sum(n_rows) over (partition by dataset), 0) as share_percent,
    max(n_rows) over (partition by dataset) - n_rows as shortfall
from (select dataset, unnest([0, 1]) as exited from {_DATASETS})
left join customers using (dataset, exited)
group by dataset, exited
"""

REQUEST_RANGE_CHECKS = f"""
select request_id,
    coalesce(list(name order by name) filter (v is null), []) as missing_fields,
    coalesce(list(name order by name) filter (v < lo), []) as too_low,
    coalesce(list(name order by name) filter (v > hi), []) as too_high
from ({_RANGE_CHECK_ROWS}) where v is null or v < lo or v > hi group by request_id
"""
