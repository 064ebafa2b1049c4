"""DuckDB reference SQL for ``queries.serving``."""

from staygauge.queries.shared_sql import (
    EXPORTED,
    REQUESTS,
    UPLOADED,
    encoded,
    for_each,
    has_columns_once,
    parse_finite_number,
    probabilities,
    scored_cte,
)
from staygauge.schema import FAMILIES, FEATURES, FORM_NAMES

_LATEST = f"""{REQUESTS},
latest as (
    select *, count(*) over (partition by customerid) as n_requests
    from requests where complete and customerid is not null
    qualify row_number() over (partition by customerid order by sent_at desc, request_id desc) = 1),
{scored_cte("latest")}"""

SCORE_UPLOADS = f"""
with {UPLOADED}, {scored_cte("uploaded")}
select file_id, line_no, {", ".join(FEATURES)}, churn_probability, prediction from scored
"""

UPLOAD_RECEIPTS = f"""
with {UPLOADED}, {scored_cte("uploaded")}
select file_id, if(bad_columns = [], 'accepted', 'rejected') as status, bad_columns,
    (select count(*) from records r where r.file_id = f.file_id) as n_records,
    (select count(*) from scored s where s.file_id = f.file_id) as num_predictions,
    (select count(*) from scored s where s.file_id = f.file_id and p >= 0.3) as n_flagged
from (select file_id, [c for c in {sorted(FEATURES)} if len([n for n in names if n = c]) != 1]
          as bad_columns
      from files) f
"""

SCORE_API_REQUESTS = f"""
with {REQUESTS}, {scored_cte("(select * from requests where complete)")}
select request_id, if(requests.complete, 'ok', 'rejected') as status, prediction, churn_percent,
    risk_tier
from requests left join scored using (request_id)
"""

_FORMS = f"""
posts as (select distinct post_id, string_split(body, '&') as pieces from form_posts),
fields as (
    select post_id, name,
        [piece[len(name) + 2:] for piece in pieces if split_part(piece, '=', 1) = name][-1] as raw,
        trim(try(url_decode(replace(raw, '+', ' '))), ' ') as text, {parse_finite_number("text")} as number,
        coalesce(number = if(name in ('CreditScore', 'Age', 'Balance', 'EstimatedSalary'),
                             number, try_cast(number as int)), false) as ok
    from (select *, unnest({list(FORM_NAMES.values())}) as name from posts)),
parsed as (
    select post_id, coalesce(list(name order by name) filter (not ok), []) as bad_fields,
        {for_each(FEATURES, "max(number) filter (ok and lower(name) = '$') as $")}
    from fields group by post_id),
good as (
    select * replace (geography::int as geography, gender::int as gender)
    from parsed where bad_fields = [])"""

SCORE_FORM_POSTS = f"""
with {_FORMS}, {scored_cte("good")}
select post_id, parsed.bad_fields, prediction, churn_percent, risk_tier
from parsed left join scored using (post_id)
"""

UPSERT_LATEST_SCORES = f"""
with {_LATEST}
select customerid, request_id, sent_at, churn_probability, prediction, risk_tier, n_requests
from scored
"""

RETENTION_OUTREACH_LIST = f"""
with {_LATEST}
select ['france', 'germany', 'spain'][geography + 1] as country,
    row_number() over (
        partition by geography order by churn_probability desc, balance desc, customerid)::int
        as rank_no,
    customerid, request_id, balance, churn_probability
from scored where p >= 0.3 and geography in (0, 1, 2) qualify rank_no <= 100
"""

SCORE_WITH_ALL_MODELS = f"""
with {encoded("test_customers")}, {", ".join(map(probabilities, FAMILIES))}
select rownumber, exited as actual, {for_each(FAMILIES, "p_$.p as p_$")}
from encoded {for_each(FAMILIES, "join p_$ using (id)", " ")}
"""

RISK_TIER_OUTCOMES = f"""
with {scored_cte("(select * from test_customers where exited in (0, 1))", coded=False)}
select risk_tier, count(p) as n_customers, count(*) filter (exited = 1) as n_churners,
    count(*) filter (p >= 0.3) as n_flagged, avg(p) as mean_probability, avg(exited) as churn_rate
from (values ('High'), ('Medium'), ('Low')) tiers (risk_tier) left join scored using (risk_tier)
group by risk_tier
"""

RETUNE_SERVING_THRESHOLD = f"""
with {REQUESTS}, {_FORMS},
on_test as (
    with {scored_cte("(select * from test_customers where exited in (0, 1))", coded=False)}
    select exited, p, unnest(range(10, 91)) as k from scored),
best as (
    select k from on_test group by k
    order by 2 * count(*) filter (exited = 1 and p >= k / 100)
        / greatest(count(*) filter (p >= k / 100) + sum(exited), 1) desc, k
    limit 1),
items as (
    select 'api' as channel, request_id as item_id, {for_each(FEATURES, "$")}
    from requests where complete
    union all select 'form', post_id, {for_each(FEATURES, "$")} from good),
{scored_cte("items")},
decided as (select *, coalesce((select k from best), 30)::int as threshold_pct from scored)
select channel, item_id, threshold_pct, (p >= threshold_pct / 100)::int as prediction,
    case (p >= threshold_pct / 100)::int - (p >= 0.3)::int
        when 0 then 'same' when 1 then 'newly_flagged' else 'cleared' end as outcome,
    churn_percent, risk_tier
from decided
"""

PREDICTION_OUTCOMES_BY_MONTH = f"""
with {EXPORTED}, {REQUESTS}, {scored_cte("(select * from requests where complete)")},
labels as materialized (
    select try_cast(text as bigint) as customerid, delivered_at, file_id, line_no, exited
    from exported join records using (file_id, line_no) join cells using (file_id, line_no)
    where exported.typed and {has_columns_once(["customerid"])} and name = 'customerid'
        and regexp_full_match(text, '[0-9]{{1,18}}') and exited in (0, 1)),
followed as (
    select sent_at, prediction, exited
    from scored left join labels on scored.customerid = labels.customerid and delivered_at > sent_at
    qualify row_number() over (
        partition by request_id order by delivered_at, file_id desc, line_no desc) = 1)
select date_trunc('month', sent_at)::date as month_start,
    count(*) as n_requests, count(exited) as n_known,
    count(*) filter (prediction = 1 and exited = 1) as tp,
    count(*) filter (prediction = 1 and exited = 0) as fp,
    count(*) filter (prediction = 0 and exited = 1) as fn,
    count(*) filter (prediction = 0 and exited = 0) as tn,
    if(n_known > 0, tp / greatest(tp + fp, 1), null) as precision_pos,
    if(n_known > 0, tp / greatest(tp + fn, 1), null) as recall_pos,
    if(n_known > 0, 2 * tp / greatest(2 * tp + fp + fn, 1), null) as f1
from followed group by month_start
"""
