"""DuckDB reference SQL for ``queries.history``."""

from staygauge.operators.history import METRICS
from staygauge.queries.shared_sql import for_each, real

_ROUND_HALF_UP = "round(try_cast($::varchar as decimal(38, 24)), {})"

_RUNS = f"""
runs as (
    select * replace ({for_each(METRICS, real("$") + " as $")}),
        if(len([f for f in cv_f1 if isfinite(f)]) = len(cv_f1), cv_f1, null) as folds,
        list_avg(folds) as cv_mean, list_stddev_pop(folds) as cv_std
    from tracked_runs),
finished as (select * from runs where ended_at is not null),
kept as (
    select * from finished qualify row_number() over (
        partition by session_id, stage, model order by started_at desc, run_id desc) = 1),
chosen as (
    select * from kept where stage = 'Tuned' and roc_auc is not null
    qualify row_number() over (partition by session_id order by roc_auc desc, model) = 1)"""

COMPARE_TRAINING_RUNS = f"""
with {_RUNS}
select run_id, session_id, stage, model, best_params, test_accuracy, f1, roc_auc, lift_score,
    cv_mean, cv_std,
    f1 is not null and row_number() over (
        partition by session_id, stage order by f1 desc nulls last, model) = 1 as best_in_stage,
    run_id in (select run_id from chosen) as best_overall
from kept
"""

LOG_RUN_METRICS = f"""
with {_RUNS},
amounts as (
    select run_id, 'metric' as kind, unnest({[*METRICS, "cv_mean", "cv_std"]}) as name,
        unnest([{", ".join(METRICS)}, cv_mean, cv_std]) as amount
    from finished
    union all
    select run_id, 'param', member.key,
        if(member.type in ('BIGINT', 'UBIGINT', 'DOUBLE'), member.value::double, null)
    from finished, json_each(if(json_valid(best_params), best_params, null)) member
    where trim(best_params) like '{{%'
    qualify row_number() over (partition by run_id, member.key order by member.id desc) = 1)
select run_id, kind, name, session_id, stage, model, amount
from amounts join finished using (run_id) where isfinite(amount)
"""

RECORD_SESSION_METADATA = f"""
with {_RUNS}
select session_id,
    if(count(distinct (r.stage, r.model)) filter (
        r.ended_at is not null and r.stage in ('Baseline', 'Tuned')
        and r.model in ('forest', 'tree', 'logistic', 'boosted')) = 8, 'success', 'failure')
        as status,
    count(*) as n_runs, max(c.model) as best_model, max(c.roc_auc) as roc_auc,
    date_diff('microsecond', min(r.started_at), max(r.ended_at)) / 1e6 as elapsed_seconds,
    max(r.ended_at) as finished_at
from runs r left join chosen c using (session_id) group by session_id
"""

RUN_VERDICTS = f"""
with {_RUNS}
select run_id, abs(train_accuracy - test_accuracy) as gap,
    case when gap < 0.05 then 'Minimal' when gap < 0.10 then 'Average' when gap < 0.15 then 'High'
         when gap >= 0.15 then 'Extreme' end as overfit_label,
    case when lift_score / 0.5 < 0.95 then 'Below BAR' when lift_score / 0.5 > 1.05 then 'Above BAR'
         when lift_score is not null then 'Around BAR' end as lift_label,
    [issue for issue in [
        if(test_accuracy < 0.6, 'low_accuracy', null), if(gap >= 0.05, 'overfit', null),
        if(lift_score < 1.2, 'low_lift', null), if(f1 < 0.5, 'low_f1', null),
        if(roc_auc < 0.6, 'low_auc', null)] if issue is not null] as issues,
    issues = [] as is_strong
from finished
"""

RUN_SUMMARIES = f"""
select run_id,
    printf('Train accuracy %.4f, test accuracy %.4f, gap %.4f (%s)',
           {for_each(["train_accuracy", "test_accuracy", "gap"], _ROUND_HALF_UP.format(4))},
           overfit_label) as overfit_warning,
    printf('Top-decile lift %.3f (%s)', {for_each(["lift_score"], _ROUND_HALF_UP.format(3))}, lift_label)
        as lift_status,
    stage || ' ' || model || if(is_strong, ' is strong and generalises well',
        ' shows ' || replace(array_to_string(issues, ', '), '_', ' ')) as conclusion
from ({RUN_VERDICTS}) join tracked_runs using (run_id)
"""

TOP_FEATURES_BY_RUN = f"""
with {_RUNS}
select run_id,
    row_number() over (partition by run_id order by abs(weight) desc, feature)::int as rank_no,
    stage, model, feature, abs(weight) as importance
from (select run_id, stage, model, unnest(importances, recursive := true) from finished)
where feature is not null and isfinite(weight) qualify rank_no <= 10
"""

MODEL_LEADERBOARD = f"""
with {_RUNS},
winners as (
    select run_id from finished where f1 is not null
    qualify row_number() over (partition by session_id, stage order by f1 desc, model) = 1)
select stage, model, count(*) as n_runs, count(ended_at) as n_finished,
    avg(f1) filter (ended_at is not null) as mean_f1,
    avg(roc_auc) filter (ended_at is not null) as mean_auc,
    avg(date_diff('microsecond', started_at, ended_at) / 1e6) as mean_seconds,
    count(winners.run_id) as n_wins
from runs left join winners using (run_id) group by stage, model
"""
