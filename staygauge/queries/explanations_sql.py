"""DuckDB reference SQL for the linear attribution query in ``queries.explanations``."""

from staygauge.queries.shared_sql import encoded

_BY_SLOT = "select generate_subscripts(inputs, 1) - 1 as slot, unnest(inputs) as x from"

LINEAR_ATTRIBUTION = f"""
with {encoded("train_customers", name="train")}, {encoded("test_customers", name="test")},
terms as (
    select slot, weights[slot + 1] as weight, avg(x) as mean
    from ({_BY_SLOT} train), saved_models where model = 'logistic' group by all)
select feature, weight, avg(abs(weight * (x - mean))) as mean_abs,
    row_number() over (order by round(mean_abs, 9) desc, slot)::int as rank_no
from ({_BY_SLOT} test) join terms using (slot) join saved_features using (slot)
group by feature, weight, slot
"""
