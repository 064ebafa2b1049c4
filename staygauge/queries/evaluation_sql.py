"""DuckDB reference SQL for the exact queries in ``queries.evaluation``."""

from staygauge.queries.shared_sql import fold, for_each

_MODELS = [
    f"{family}_{stage}"
    for stage in ("base", "tuned")
    for family in ("forest", "tree", "logistic", "boosted")
]
# DuckDB may evaluate `between` from Parquet statistics, which do not account for NaN.
_IN_RANGE = "isfinite(p) and p between 0 and 1"
_SCORES = (
    f"scores as (select * from holdout_scores where actual in (0, 1) and {_IN_RANGE})"
)

_BINNED = """
sorted as (select model, list(p order by p) as ps from scores group by model),
edges as (
    select model, list_sort(list_distinct([
        ps[t // 10 + 1] + (coalesce(ps[t // 10 + 2], 0) - ps[t // 10 + 1]) * (t % 10) / 10
        for t in [k * (len(ps) - 1) for k in range(11)]])) as edges
    from sorted),
binned as (
    select scores.*, len([e for e in edges[2:] if e < p])::int as decile
    from scores join edges using (model))"""


def _ratio(numerator: str, denominator: str) -> str:
    return f"coalesce({numerator} / nullif({denominator}, 0), 0)"


def _churn_metrics(predicate: str) -> str:
    tp = f"count(*) filter ({predicate} and actual = 1)"
    predicted_pos = f"count(*) filter ({predicate})"
    return f"""{_ratio(tp, predicted_pos)} as precision_pos, {_ratio(tp, "sum(actual)")} as recall_pos,
        {_ratio(f"2 * {tp}", f"{predicted_pos} + sum(actual)")} as f1"""


def _mid_rank(partition_by: str) -> str:
    return f"""rank() over (partition by {partition_by} order by p)
        + (count(*) over (partition by {partition_by}, p) - 1) / 2 as mid_rank"""


_AUC = """(sum(mid_rank * actual) - sum(actual) * (sum(actual) + 1) / 2)
    / nullif(sum(actual) * sum(1 - actual), 0) as roc_auc"""

EVALUATE_MODELS = f"""
with {_SCORES}, {_BINNED}
select model, count(*) as n_rows, avg(((p > 0.5)::int = actual)::int) as accuracy,
    {_churn_metrics("p > 0.5")}, {_AUC},
    avg(actual) filter (decile = top) / nullif(avg(actual), 0) as lift_score
from (select *, {_mid_rank("model")}, max(decile) over (partition by model) as top from binned)
group by model
"""

CONFUSION_MATRIX = f"""
with {_SCORES}
select model, cut, class as actual, count(*) filter (actual = class and not flag) as predicted_stay,
    count(*) filter (actual = class and flag) as predicted_churn
from (select *, unnest(['default', 'serving']) as cut, unnest([p > 0.5, p >= 0.3]) as flag
      from scores), (values (0), (1)) classes (class)
group by model, cut, class
"""

CLASSIFICATION_REPORT = f"""
with {_SCORES},
counts as (
    select model, class, count(*) filter (actual = class and (p > 0.5)::int = class) as hits,
        count(*) filter ((p > 0.5)::int = class) as predicted,
        count(*) filter (actual = class) as support
    from scores, (values (0), (1)) classes (class) group by all),
per_class as (
    select model, class::varchar as class_name, {_ratio("hits", "predicted")} as precision_score,
        {_ratio("hits", "support")} as recall_score,
        {_ratio("2 * hits", "predicted + support")} as f1, support
    from counts)
select * from per_class
union all
select model, 'macro', avg(precision_score), avg(recall_score), avg(f1), sum(support)::bigint
from per_class group by model
union all
select model, 'weighted', weighted_avg(precision_score, support),
    weighted_avg(recall_score, support), weighted_avg(f1, support), sum(support)::bigint
from per_class group by model
"""

ROC_CURVE = f"""
with {_SCORES},
points as (
    select model, row_number() over falling as point_no, p as threshold,
        sum(sum(actual)) over falling::bigint as tp,
        sum(sum(1 - actual)) over falling::bigint as fp,
        tp / sum(sum(actual)) over (partition by model) as tpr,
        fp / sum(sum(1 - actual)) over (partition by model) as fpr
    from scores
    where model in (select model from scores group by model having count(distinct actual) = 2)
    group by model, p window falling as (partition by model order by p desc))
select * from points union all select distinct model, 0, null, 0, 0, 0, 0 from points
"""

THRESHOLD_SWEEP = f"""
with {_SCORES}
select model, k::int as threshold_pct,
    count(*) filter (flag and actual = 1) as tp, count(*) filter (flag and actual = 0) as fp,
    count(*) filter (not flag and actual = 1) as fn,
    count(*) filter (not flag and actual = 0) as tn, {_churn_metrics("flag")}
from (select *, p >= k / 100 as flag from scores, range(10, 91) percents (k))
group by model, k
"""

BEST_F1_THRESHOLD = f"""
select model, threshold_pct, f1, precision_pos, recall_pos, tp + fp as n_flagged,
    max(f1) filter (threshold_pct = 30) over (partition by model) as f1_served
from ({THRESHOLD_SWEEP})
qualify row_number() over (partition by model order by f1 desc, threshold_pct) = 1
"""

COST_OPTIMAL_THRESHOLD = f"""
select model, threshold_pct, fn, fp, 5 * fn + fp as total_cost,
    max(total_cost) filter (threshold_pct = 30) over (partition by model) as served_cost,
    served_cost - total_cost as saving
from ({THRESHOLD_SWEEP})
qualify row_number() over (partition by model order by total_cost, threshold_pct) = 1
"""

LIFT_GAIN_TABLE = f"""
with {_SCORES}, {_BINNED}
select *, sum(events) over falling::bigint as cumulative_events,
    sum(total) over falling::bigint as cumulative_total,
    cumulative_events / nullif(sum(events) over (partition by model), 0) as gain,
    cumulative_total / sum(total) over (partition by model) as cumulative_perc,
    gain / cumulative_perc as lift
from (select model, decile, count(*) as total, sum(actual)::bigint as events
      from binned group by all)
window falling as (partition by model order by decile desc)
"""

ASSIGN_SCORE_DECILES = f"""
with scores as (select * from holdout_scores where {_IN_RANGE}), {_BINNED}
select rownumber, model, decile, decile = max(decile) over (partition by model) as is_top
from binned
"""

METRICS_BY_SEGMENT = f"""
with {_SCORES},
placed as (
    select model, actual, p, coalesce({fold("geography")}, '') as geography,
        coalesce({fold("gender")}, '') as gender
    from scores left join test_customers using (rownumber))
select model, geography, gender, count(*) as n_rows, sum(actual)::bigint as n_churners,
    count(*) filter (p >= 0.3) as n_flagged, {_churn_metrics("p >= 0.3")}, {_AUC}
from (select *, {_mid_rank("model, geography, gender")} from placed)
group by model, geography, gender
"""

PROBABILITY_TABLE = f"""
select c.rownumber, exited as actual,
    {for_each(_MODELS, "max(p) filter (model = '$') as $_prob")}, count(p)::int as n_scores
from test_customers c left join holdout_scores s
    on c.rownumber = s.rownumber and {_IN_RANGE} and model in {tuple(_MODELS)}
group by c.rownumber, exited
"""

BASELINE_VS_TUNED = f"""
with {_SCORES},
pairs as (
    select b.model[:-6] as family, (b.p >= 0.3)::int = actual as base_right,
        (t.p >= 0.3)::int = actual as tuned_right, abs(b.p - t.p) as change
    from scores b join scores t using (rownumber, actual)
    where ends_with(b.model, '_base') and t.model = b.model[:-6] || '_tuned')
select family, count(*) as n_pairs, count(*) filter (base_right and tuned_right) as both_right,
    count(*) filter (base_right and not tuned_right) as only_base_right,
    count(*) filter (tuned_right and not base_right) as only_tuned_right,
    count(*) filter (not base_right and not tuned_right) as both_wrong,
    avg(change) as mean_abs_change
from pairs group by family
"""
