"""DuckDB reference SQL for the exact queries in ``queries.drift``."""

from collections.abc import Sequence

from staygauge.queries.shared_sql import (
    CUSTOMERS,
    EXPORTED,
    PREDICTIONS,
    REQUESTS,
    fold,
    for_each,
    has_columns_once,
    real,
)
from staygauge.schema import (
    DECLARED_COLUMNS,
    DECLARED_NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
)


def _unpivot_sql(columns: Sequence[str]) -> str:
    return f"unnest({list(columns)}) as column_name, unnest([{for_each(columns, real('$'))}]) as v"


def _drift_test_sql(group_by: str, significance: float = 0.05) -> str:
    """Build SQL for a two-sample Kolmogorov-Smirnov test per group.

    Must follow a ``with`` clause ending in a ``samples`` CTE that has ``is_base``, ``v`` and the
    ``group_by`` columns.
    """
    return f""",
    steps as (
        select *,
            abs(count(v) filter (is_base) over upto / count(v) filter (is_base) over whole
                - count(v) filter (not is_base) over upto
                  / count(v) filter (not is_base) over whole) as gap
        from samples
        window whole as (partition by {group_by}), upto as (partition by {group_by} order by v)),
    gaps as (
        select {group_by}, count(v) filter (is_base) as n_base, count(v) filter (not is_base) as n_cur,
            case when n_base = 0 or n_cur = 0 then 'Skipped - Empty column'
                 when count(distinct (is_base, v)) filter (v is not null) = 2
                 then 'Skipped - Constant column' end as skipped,
            if(skipped is null, max(gap), null) as d_stat,
            d_stat * sqrt(n_base * n_cur / nullif(n_base + n_cur, 0)) as scaled
        from steps group by {group_by}),
    tested as (
        select *, if(scaled < 0.2, 1, 2 * list_sum(
            [pow(-1, j - 1) * exp(-2 * pow(j * scaled, 2)) for j in range(1, 200)])) as p
        from gaps)
    select {group_by}, n_base, n_cur, d_stat, round(p, 6) as pvalue, p < {significance} as drifted,
        coalesce(skipped, if(drifted, 'Drift Detected', 'No Drift')) as remarks
    from tested"""


def drift_report(significance: float) -> str:
    """Build SQL that tests each numeric column for drift between the train and test sets."""
    return f"""
with {CUSTOMERS},
samples as (
    select dataset = 'train' as is_base, {_unpivot_sql(DECLARED_NUMERIC_COLUMNS)} from customers
    union all select true, unnest({list(DECLARED_NUMERIC_COLUMNS)}), null)
{_drift_test_sql("column_name", significance)}
"""


DRIFT_REPORT = drift_report(0.05)

DRIFT_BY_GEOGRAPHY = f"""
with {CUSTOMERS},
samples as (
    select {fold("geography")} as geography, dataset = 'train' as is_base,
        {_unpivot_sql(DECLARED_NUMERIC_COLUMNS)}
    from customers where {fold("geography")} is not null)
{_drift_test_sql("geography, column_name")}
"""

DRIFT_BY_EXPORT = f"""
with {EXPORTED},
accepted as (select file_id from files where {has_columns_once(DECLARED_COLUMNS)}),
samples as (
    select file_id, true as is_base, {_unpivot_sql(DECLARED_NUMERIC_COLUMNS)} from accepted, train_customers
    union all select file_id, false, {_unpivot_sql(DECLARED_NUMERIC_COLUMNS)} from exported
    union all select file_id, false, unnest({list(DECLARED_NUMERIC_COLUMNS)}), null from accepted)
{_drift_test_sql("file_id, column_name")}
"""

SERVING_DRIFT_BY_MONTH = f"""
with {REQUESTS},
dated as (select *, date_trunc('month', sent_at)::date as month_start from requests),
samples as (
    select month_start, false as is_base, {_unpivot_sql(NUMERIC_FEATURES)} from dated
    union all
    select month_start, true, {_unpivot_sql(NUMERIC_FEATURES)}
    from (select distinct month_start from dated), train_customers)
{_drift_test_sql("month_start, column_name")}
"""

SCORE_DRIFT_BY_MONTH = f"""
with {PREDICTIONS},
dated as (
    select date_trunc('month', predicted_at)::date as month_start, logged_probability as v
    from predictions),
samples as (
    select month_start, false as is_base, v from dated
    union all select (month_start + interval 1 month)::date, true, v from dated)
{_drift_test_sql("month_start")} where n_cur > 0
"""

CATEGORY_SKEW = f"""
with {REQUESTS},
seen as (
    select true as in_train, unnest(['geography', 'gender']) as column_name,
        unnest([{fold("geography")}, {fold("gender")}]) as category
    from train_customers
    union all
    select false, unnest(['geography', 'gender']), unnest([
        case geography when 0 then 'france' when 1 then 'germany' when 2 then 'spain'
             else 'code:' || geography end,
        case gender when 0 then 'female' when 1 then 'male' else 'code:' || gender end])
    from requests)
select column_name, category, count(*) filter (in_train) as n_train,
    count(*) filter (not in_train) as n_requests,
    n_train / nullif(sum(n_train) over (partition by column_name), 0) as train_share,
    n_requests / nullif(sum(n_requests) over (partition by column_name), 0) as request_share,
    n_train = 0 as unseen
from seen where category is not null group by column_name, category
"""
