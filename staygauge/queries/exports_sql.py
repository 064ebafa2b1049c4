"""DuckDB reference SQL for ``queries.exports``."""

from staygauge.queries.shared_sql import EXPORTED, csv, has_columns_once
from staygauge.schema import DECLARED_COLUMNS, DECLARED_TYPES, DECLARED_NUMERIC_COLUMNS

_DATA_COLUMN_NAMES = (
    "[n for n in names if n not in ('rownumber', 'customerid', 'surname')]"
)
_TYPED_COLUMNS = ", ".join(
    f"{name}::{dtype} as {name}" for name, dtype in DECLARED_TYPES.items()
)

CHECK_EXPORT_HEADERS = f"""
with {csv("export_lines")}
select file_id, len(kept)::int as n_columns,
    [c for c in {sorted(DECLARED_COLUMNS)} if not list_contains(kept, c)] as absent_columns,
    list_sort(list_distinct([n for n in kept if n not in {DECLARED_COLUMNS}])) as extra_columns,
    list_sort(list_distinct([n for n in kept if len([m for m in kept if m = n]) > 1]))
        as clashing_columns,
    len(kept) = 11 as count_ok, list_has_all(kept, {list(DECLARED_COLUMNS)}) as required_ok
from (select file_id, {_DATA_COLUMN_NAMES} as kept from files)
"""

INFER_COLUMN_TYPES = f"""
with {csv("export_lines")}
select file_id, column_no::int as column_no, name as column_name,
    count(*) - count(text) as n_missing,
    case when n_missing = 0 and bool_and(regexp_full_match(text, '[+-]?[0-9]+')) then 'int'
         when count(text) = count(number) then 'float' else 'text' end as inferred_type,
    if(inferred_type = 'text', 'categorical', 'numeric') as treated_as
from cells group by file_id, column_no, name
"""

TYPE_CONFORMANCE = f"""
with {EXPORTED}
select file_id, name as column_name, count(*) as n_fields, count(*) - count(text) as n_missing,
    count(text) - count(number) as n_not_number, count(number) filter (not typed) as n_not_int,
    min(text) filter (not typed) as example, bool_and(typed) as ok
from judged where name in {DECLARED_NUMERIC_COLUMNS} group by all
"""

INGEST_EXPORTS = f"""
with {EXPORTED}
select file_id, line_no, {_TYPED_COLUMNS},
    if(row_number() over (order by md5(file_id || ':' || line_no || ':24'))
       <= ceil(count(*) over () / 5), 'test', 'train') as split
from exported where typed
"""

QUARANTINE_BAD_ROWS = f"""
with {EXPORTED}
select *, if(violations = [], 'valid', 'invalid') as verdict from (
    select file_id, line_no,
        case when not {has_columns_once(DECLARED_COLUMNS)} then ['header']
             when not well_formed then ['malformed'] else violations end as violations
    from records left join exported using (file_id, line_no))
"""

VALIDATE_EACH_EXPORT = f"""
with {EXPORTED},
checked as (
    select file_id, (select count(*) from records r where r.file_id = f.file_id) as n_records, [
        if(len({_DATA_COLUMN_NAMES}) != 11, 'column_count', null),
        if({has_columns_once(DECLARED_COLUMNS)}
           and file_id in (select file_id from records where not well_formed), 'malformed', null),
        if(file_id in (select file_id from judged where text is null), 'missing_values', null),
        if({has_columns_once(DECLARED_COLUMNS)}, null, 'required_columns')] as checks
    from files f)
select file_id, n_records, [c for c in checks if c is not null] as failed,
    if(failed = [], 'valid', 'invalid') as verdict
from checked
"""

UPSERT_CUSTOMER_MASTER = f"""
with {EXPORTED},
versions as (
    select text::bigint as customerid, delivered_at,
        exported.* replace (lower(geography) as geography, lower(gender) as gender)
    from exported join records using (file_id, line_no) join cells using (file_id, line_no)
    where exported.typed and {has_columns_once(["customerid"])} and name = 'customerid'
        and regexp_full_match(text, '[0-9]{{1,18}}'))
select customerid, {_TYPED_COLUMNS}, file_id, delivered_at,
    count(*) over (partition by customerid) as n_versions
from versions
qualify row_number() over (
    partition by customerid order by delivered_at desc, file_id desc, line_no desc) = 1
"""
