"""DuckDB reference SQL for the exact queries in ``queries.sampling``."""

from staygauge.queries.shared_sql import encoded

STABLE_HASH_SPLIT = """
select rownumber, (('0x' || md5(rownumber || ':24')[:8])::bigint % 10000)::int as bucket,
    if(bucket < 2000, 'test', 'train') as split
from train_customers
"""

EXACT_SIZE_SPLIT = """
select rownumber, row_number() over (order by md5(rownumber || ':24'), rownumber) as shuffle_no,
    if(shuffle_no <= ceil(count(*) over () / 5), 'test', 'train') as split
from train_customers
"""

STRATIFIED_FOLDS = """
select rownumber, exited,
    (5 * (row_number() over (partition by exited order by rownumber) - 1)
     // count(*) over (partition by exited))::int as fold
from train_customers where exited in (0, 1)
"""

SAMPLE_FOR_ATTRIBUTION = f"""
with {encoded("test_customers")}
select rownumber, row_number() over (order by md5(rownumber || ':42'), rownumber)::int as draw_no,
    inputs
from encoded qualify draw_no <= 200
"""

TOMEK_LINKS = f"""
with {encoded("(select * from train_customers where exited in (0, 1))")},
points as materialized (select rownumber, exited, inputs::double[13] as x from encoded),
nearest as (
    select a.rownumber, a.exited, min({{
        'closeness': round(pow(array_distance(a.x, b.x), 2), 9),
        'rownumber': b.rownumber,
        'distance': array_distance(a.x, b.x)}}) as other
    from points a join points b on a.rownumber != b.rownumber group by all)
select a.rownumber as stayer, b.rownumber as churner, a.other.distance as distance
from nearest a join nearest b
    on a.other.rownumber = b.rownumber and b.other.rownumber = a.rownumber
where a.exited = 0 and b.exited = 1
"""
