"""Small input tables covering edge cases. All names, logs and corrupt text are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from math import inf, nan

from staygauge.schema import FEATURES, FORM_NAMES

CUSTOMER = {
    "creditscore": 600,
    "geography": "France",
    "gender": "Male",
    "age": 40,
    "tenure": 3,
    "balance": 50000.0,
    "numofproducts": 2,
    "hascrcard": 1,
    "isactivemember": 1,
    "estimatedsalary": 60000.0,
    "exited": 0,
}
ENCODED_FEATURES = {name: CUSTOMER[name] for name in FEATURES} | {
    "geography": 0,
    "gender": 1,
}
EXPORT_HEADER = "CustomerId,Surname," + ",".join(name.title() for name in CUSTOMER)
UPLOAD_HEADER = ",".join(FEATURES)

_EDGE_CASE_NUMBERS = [
    "",
    " n/a ",
    "NONE",
    "nan",
    "inf",
    "12 400",
    "３",
    "3.0",
    "3.5",
    "1e2",
    "1e999",
]
_EDGE_CASE_NUMBERS += [
    "2147483648",
    "-2147483648",
    "-0",
    "+5",
    ".5",
    "5.",
    "0x10",
    "5d",
    '" 7 "',
    "\t7",
]
_EDGE_CASE_CATEGORIES = [
    " FRANCE",
    "ESPAÑA",
    "NA",
    "1",
    "1.0",
    "7",
    '"Germany"',
    " Spain",
]


def at(days: float) -> datetime:
    """Return the UTC timestamp the given number of days after 2025-01-01."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=days)


def export_line(customerid="7", surname="Quill", **changes) -> str:
    """Build a CSV line matching ``EXPORT_HEADER``."""
    return ",".join(map(str, [customerid, surname, *(CUSTOMER | changes).values()]))


def upload_line(**changes) -> str:
    """Build a CSV line matching ``UPLOAD_HEADER``."""
    return ",".join(map(str, (ENCODED_FEATURES | changes).values()))


def make_request(
    request_id: int, days: float = 0, customerid: int | None = 1, **changes
) -> dict:
    """Build a ``score_requests`` row."""
    metadata = {"request_id": request_id, "sent_at": at(days), "customerid": customerid}
    return metadata | ENCODED_FEATURES | changes


def make_file_rows(
    file_id: int, lines: list[str], days: float = 0, first: int = 1
) -> list[tuple]:
    """Build one row per line of a CSV file, with line numbers starting at ``first``."""
    return [
        (file_id, line_no, at(days), line) for line_no, line in enumerate(lines, first)
    ]


def _make_csv_file_rows(header: str, make_line, extra_lines: list[str]) -> list[tuple]:
    def reverse_columns(text: str) -> str:
        return ",".join(reversed(text.split(",")))

    dirty_lines = [
        *[make_line(age=text) for text in _EDGE_CASE_NUMBERS],
        *[make_line(balance=text) for text in _EDGE_CASE_NUMBERS],
        *[make_line(geography=text) for text in _EDGE_CASE_CATEGORIES],
        *[
            "",
            "   ",
            "\t",
            make_line() + ",",
            make_line()[:9],
            header,
            make_line(),
            make_line(),
            *extra_lines,
        ],
        *[
            make_line(gender=text)
            for text in ['M"ale', '"Male', '"Ma"le', '"a" "b"', '""', '""""']
        ],
    ]
    quoted_header = ",".join(f' "{name.upper()} " ' for name in header.split(","))
    rows = [
        *make_file_rows(1, ["\ufeff" + quoted_header, *dirty_lines], days=40),
        *make_file_rows(2, [make_line(), make_line()], first=2),
        *make_file_rows(3, ['"' + header, make_line()]),
        *make_file_rows(4, [header]),
        *make_file_rows(5, [header + ",AGE,,", make_line() + ",1,,"]),
        *make_file_rows(6, [header.replace(",", ";"), make_line().replace(",", ";")]),
        *make_file_rows(
            7,
            [
                reverse_columns(text)
                for text in (header, make_line(age=70), make_line(age=71))
            ],
            days=40,
        ),
        *make_file_rows(8, ["", "x"]),
        *make_file_rows(9, [header + ",Größe", make_line(tenure="") + ",x"], days=3),
    ]
    return rows + rows[:3]


def _make_customers(n_rows: int, edge_cases: list[dict]) -> list[dict]:
    valid_rows = [
        {"age": 20 + 7 * i % 50, "balance": i % 3 * 900.5, "exited": int(i % 4 == 0)}
        for i in range(n_rows)
    ]
    return [
        {"rownumber": 3 * n - 5} | CUSTOMER | row
        for n, row in enumerate(valid_rows + edge_cases)
    ]


_EDGE_CASE_CUSTOMERS = [
    dict.fromkeys(CUSTOMER),
    dict.fromkeys(FEATURES) | {"exited": 1},
    *[{"balance": value} for value in (nan, inf, -inf, -0.0, -1.0, 1e12)],
    *[
        {"geography": text}
        for text in ("", "  ", " GERMANY ", "ESPAÑA", "1", "NA", "st. `x'")
    ],
    *[{"exited": label} for label in (0, 1, 1, 0, 2, -1)],
    {"hascrcard": 2, "isactivemember": -1, "gender": "F", "creditscore": -(2**31)},
]


def _make_scores() -> list[tuple]:
    boundary_scores = [
        0.0,
        0.1,
        0.29,
        0.3,
        0.1 + 0.2,
        0.5,
        0.57,
        0.58,
        0.7,
        0.9,
        1.0,
        nan,
        None,
        -0.1,
        1.5,
    ]
    scores_by_model = {
        "tree_base": [(i % 2, p) for i, p in enumerate(boundary_scores * 2)],
        "tree_tuned": [(i % 2, 0.2 if i < 20 else i / 40) for i in range(33)],
        "forest_base": [(0, 0.1), (0, 0.6), (None, 0.9), (2, 0.9)],
        "flat_base": [(0, 0.3), (1, 0.3), (1, 0.3)],
        "lone": [(1, 0.4)],
        "a_base_base": [(0, 0.2), (1, 0.8)],
        "a_base_tuned": [(1, 0.2), (1, 0.1)],
        "Tree_Tuned": [(1, nan)],
    }
    return [
        (3 * i - 5, model, *score)
        for model, scores in scores_by_model.items()
        for i, score in enumerate(scores)
    ]


def _make_requests() -> list[dict]:
    changes = [
        *[
            {"balance": value}
            for value in (None, nan, inf, -0.0, -0.01, 250000.0, 250000.01)
        ],
        *[
            {"geography": code, "age": 60.5, "numofproducts": 3}
            for code in (None, -1, 0, 1, 2, 3)
        ],
        {"age": 17.9, "tenure": 11, "gender": None},
    ]
    rows = [
        make_request(n, 15.5 * n, n % 5 or None, **change)
        for n, change in enumerate(changes)
    ]
    same_timestamp_rows = [
        make_request(20 + n, 68.1, customerid=9, age=50 + n, numofproducts=4)
        for n in range(3)
    ]
    return rows + same_timestamp_rows + rows[2:9]


def _make_form_posts() -> list[tuple]:
    valid_body = "&".join(
        f"{FORM_NAMES[name]}={value}" for name, value in ENCODED_FEATURES.items()
    )
    suffixes = [
        "",
        "&",
        "&Age",
        "&Age=",
        "&Age=61",
        "&age=x",
        "&XAge=x",
        "&%41ge=x",
        "&x=Age=y",
    ]
    suffixes += [
        "&Age=%36%31",
        "&Age=+61%20",
        "&Age=%2B61",
        "&Age=6%",
        "&Age=%zz",
        "&Age=6=1",
    ]
    suffixes += [
        "&Tenure=2.0",
        "&Tenure=2.5",
        "&Geography=1e0",
        "&Geography=9",
        "&Age=NaN",
    ]
    suffixes += ["&Age=61%0A", "&Age=1e999", "&Age=%３６", "&Note=" + "é" * 9000]
    bodies = [valid_body + suffix for suffix in suffixes] + [
        "",
        "=",
        "Age=61",
        "Age=x&" + valid_body,
    ]
    rows = [(n, at(n), body) for n, body in enumerate(bodies)]
    return rows + rows[:2]


def _make_log_entry(features: dict | None = None, **changes) -> str:
    entry = {
        "input": ENCODED_FEATURES | (features or {}),
        "prediction": 1,
        "churn_probability": 0.4,
    }
    return json.dumps(entry | {"timestamp": "2025-01-31T23:59:59.999999"} | changes)


def _make_prediction_log() -> list[tuple]:
    timestamps = [
        "2025-02-01T00:00:00",
        "2025-04-01T00:00:00",
        "2025-02-30T00:00:00",
        "2025-02-01",
        5,
    ]
    timestamps += ["2025-02-01T00:00:00.123", "2025-03-09T02:30:00"]
    payloads = [
        *[
            _make_log_entry(churn_probability=p)
            for p in (0.3, 0.7, 1, 55, 120, -0.5, "0.5", None, nan)
        ],
        *[_make_log_entry(prediction=value) for value in (0, 2, 1.0, True)],
        *[_make_log_entry(timestamp=value) for value in timestamps],
        *[_make_log_entry({"tenure": value}) for value in (3.0, "3", None, [3])],
        *[
            _make_log_entry({"geography": 5, "hascrcard": -1}),
            _make_log_entry(input=7),
            _make_log_entry(note="extra"),
        ],
        _make_log_entry().replace("0.4", "1e999"),
        *[
            _make_log_entry() + suffix
            for suffix in (" and more", "}", "]", "," + _make_log_entry())
        ],
        *[
            _make_log_entry()[:-1],
            _make_log_entry()[:60],
            _make_log_entry().replace('"', "'"),
            f"[{_make_log_entry()}]",
            "",
        ],
    ]
    lines = [
        f"2025-01-31 23:59:59,999 INFO: Prediction: {payload}" for payload in payloads
    ]
    lines += [
        "",
        "Traceback",
        f"2025-01-31 23:59:59,999 ERROR: {lines[0]}",
        " " + lines[0],
    ]
    rows = [(1, line_no, line) for line_no, line in enumerate(lines + lines[:1])]
    return rows + rows[:2]


def _make_feedback_log() -> list[tuple]:
    lines = {
        1: "end of a message from an earlier file",
        2: "2025-03-09T02:30:00 - one - two ",
        3: "",
        5: "2025-02-30T10:00:00 - no such day",
        90: "2025-01-01T10:00:00.123 - too few digits",
        900_000: "größer 🙂",
        900_001: "2025-01-01T10:00:00.000001 - ",
        900_002: "2025-01-01T10:00:00.000001 - ",
        900_003: "2025-01-01T10:00:00 -",
    }
    rows = [(1, line_no, line) for line_no, line in lines.items()]
    return [*rows, *rows[1:3], (2, 4, "no start in this file")]


def _make_tracked_runs() -> list[dict]:
    metrics = {
        "train_accuracy": 0.85,
        "test_accuracy": 0.8,
        "f1": 0.6,
        "precision_pos": 0.5,
    }
    metrics |= {"recall_pos": 0.7, "roc_auc": 0.8, "lift_score": 3.0}
    importances = [
        ("b", -0.5),
        ("a", 0.5),
        ("a", 0.5),
        (None, 1.0),
        ("n", nan),
        ("i", -inf),
        None,
    ]
    importances += [(f"é{index}", 0.0) for index in range(9)]
    params = [
        '{"C": 1, "c": 2e-3, "C": 0.5}',
        '{"a": 1, "a": "x"}',
        '{"a": "1", "b": null}',
        "[1]",
    ]
    params += [
        '{"a": {"b": 1}, "c.d": -7, "t": true}',
        '{"a": 1',
        '{"a": 1} x',
        "{'a': 1}",
    ]
    params += ['{"a": 1, "b": {"c": tru}}', '{"a": 1, "b": [1,, 2]}', "7", ""]
    full_session = [
        {"stage": stage, "model": model}
        for stage in ("Baseline", "Tuned")
        for model in ("tree", "forest", "logistic", "boosted")
    ]
    edge_cases = [
        *[{"best_params": text} for text in params],
        *[
            {"cv_f1": fold_scores, "model": f"m{fold_scores}"}
            for fold_scores in ([], [0.5], [0.5, None], [inf, 0.1])
        ],
        *[
            {"lift_score": lift, "session_id": 3}
            for lift in (0.47, 0.475, 0.525, 0.53, None)
        ],
        dict.fromkeys(metrics, nan) | {"session_id": 3, "started_at": at(0.5)},
        dict.fromkeys(metrics, inf) | {"session_id": 3, "model": "forest"},
        {
            "session_id": 3,
            "stage": "tuned",
            "importances": importances,
            "test_accuracy": 0.55,
        },
        {"session_id": 4, "ended_at": None, "importances": importances},
    ]
    defaults = {
        "session_id": 2,
        "stage": "Tuned",
        "model": "tree",
        "cv_f1": [0.5, 0.7],
        **metrics,
    }
    defaults |= {"started_at": at(0), "ended_at": at(1.0000001)}
    runs = [run | {"session_id": 1} for run in full_session] + edge_cases
    return [defaults | run | {"run_id": run_id} for run_id, run in enumerate(runs)]


_EXPORT_ONLY_LINES = [
    *[export_line(customerid=text) for text in ("007", "", "7.0", "9" * 18, "9" * 19)],
    *[export_line(exited=text) for text in ("1.0", "2")],
    export_line(surname='"Quill, ""Jo""' + " é" * 9000 + '"'),
]

TABLES = {
    "export_lines": _make_csv_file_rows(EXPORT_HEADER, export_line, _EXPORT_ONLY_LINES),
    "upload_lines": _make_csv_file_rows(UPLOAD_HEADER, upload_line, []),
    "train_customers": _make_customers(30, _EDGE_CASE_CUSTOMERS),
    "test_customers": _make_customers(
        8, [*_EDGE_CASE_CUSTOMERS, {"geography": "Iceland"}]
    ),
    "holdout_scores": _make_scores(),
    "score_requests": _make_requests(),
    "form_posts": _make_form_posts(),
    "prediction_log": _make_prediction_log(),
    "feedback_log": _make_feedback_log(),
    "tracked_runs": _make_tracked_runs(),
}
