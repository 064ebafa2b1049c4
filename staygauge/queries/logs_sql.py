"""DuckDB reference SQL for ``queries.logs``."""

from staygauge.queries.shared_sql import ISO_TIME, PREDICTIONS, scored_cte
from staygauge.schema import FEATURES

LOAD_PREDICTION_LOG = f"""
with {PREDICTIONS}
select file_id, line_no, predicted_at, struct_pack({", ".join(FEATURES)}) as input,
    logged_prediction as prediction, logged_probability as churn_probability
from predictions
"""

LOAD_FEEDBACK_LOG = f"""
with timed as (
    select distinct *, regexp_extract(line, '^({ISO_TIME}) - ', 1) as stamp,
        try_cast(stamp as timestamp) as written_at
    from feedback_log),
assigned as (
    select *, count(written_at) over (partition by file_id order by line_no) as message_no
    from timed)
select file_id, min(line_no) as line_no, max(written_at) as written_at,
    string_agg(if(written_at is null, line, line[len(stamp) + 4:]), chr(10) order by line_no)
        as message,
    count(*) as n_lines
from assigned where message_no > 0 group by file_id, message_no
"""

DAILY_PREDICTION_SUMMARY = f"""
with {PREDICTIONS}
select predicted_at::date as log_date, count(*) as n_predictions,
    count(*) filter (logged_prediction = 1) as n_flagged, avg(p) as mean_probability,
    count(*) filter (p >= 0.7) as n_high, count(*) filter (p >= 0.4 and p < 0.7) as n_medium,
    count(*) filter (p < 0.4) as n_low,
    count(*) filter (logged_prediction != (p >= 0.3)::int) as n_off_threshold
from (select *, logged_probability as p from predictions) group by log_date
"""

READABLE_PREDICTIONS = f"""
with {PREDICTIONS}
select file_id, line_no,
    case geography when 0 then 'France' when 1 then 'Germany' when 2 then 'Spain' end as country,
    case gender when 0 then 'Female' when 1 then 'Male' end as gender,
    if(hascrcard = 0, 'No', 'Yes') as has_card, if(isactivemember = 0, 'No', 'Yes') as is_active,
    greatest(0, least(100, logged_probability * if(logged_probability <= 1, 100, 1)))
        as gauge_percent,
    if(logged_prediction = 1, 'likely to churn', 'likely to stay') as outlook
from predictions
"""

REPLAY_PREDICTION_LOG = f"""
with {PREDICTIONS}, {scored_cte("predictions")}
select file_id, line_no, logged_probability, logged_prediction, churn_probability, prediction,
    case when prediction = logged_prediction then 'same' when prediction = 1 then 'newly_flagged'
         else 'cleared' end as outcome
from scored
"""
