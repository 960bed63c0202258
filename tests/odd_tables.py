"""Small lending tables covering data edge cases. All data is synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.plans.common_sql import APPLICATION_CATEGORIES

SKEWED_APPLICANT_ID = 7
SKEWED_LOAN_ID = 1000
BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)

# Strings that collide when case is ignored, or that need quoting or escaping in SQL or CSV.
EDGE_CASE_STRINGS = [
    "plain",
    "Plain",
    "PLAIN",
    " plain ",
    "",
    "NA",
    "a.b",
    "back`tick",
    'say "hi", ok',
    "it's",
    "c:\\new\\",
    "#first",
    "${env:HOME}",
    "two\nlines",
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f600",
    "plain__case2",
    "long " * 60,
]

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIMESTAMP = pa.timestamp("us", "UTC")

_DOUBLE_COLUMNS = "ext_source_1 ext_source_2 ext_source_3 pilot_score amt_income twin offset only_repaid"
APPLICATION_SCHEMA = pa.schema(
    [("sk_id_curr", _LONG), ("target", _INT)]
    + [(name, _TEXT) for name in APPLICATION_CATEGORIES.split(", ")]
    + [(name, _DOUBLE) for name in _DOUBLE_COLUMNS.split()]
    + [
        (name, _INT)
        for name in ("days_employed", "car_age", "flag_car", "flag_rare", "flag_const")
    ]
)
LOAN_SCHEMA = pa.schema(
    [("sk_id_bureau", _LONG), ("sk_id_curr", _LONG)]
    + [(name, _TEXT) for name in ("state", "currency", "kind")]
    + [(f"days_{name}", _INT) for name in ("opened", "to_end", "closed", "overdue")]
    + [(f"amount{name}", _DOUBLE) for name in ("", "_owed", "_limit", "_arrears")]
    + [("disputed", pa.bool_())]
)
STATEMENT_SCHEMA = pa.schema(
    zip(
        ("sk_id_bureau", "month_offset", "status", "balance", "received_at"),
        (_LONG, _INT, _TEXT, _DOUBLE, _TIMESTAMP),
    )
)
CHANGE_SCHEMA = pa.schema(
    [
        ("change_id", _LONG),
        ("changed_at", _TIMESTAMP),
        ("withdrawn", pa.bool_()),
        *LOAN_SCHEMA,
    ]
)
UPLOAD_SCHEMA = pa.schema([("file_id", _LONG), ("line_no", _INT), ("line_text", _TEXT)])

# Synthetic, deliberately malformed CSV uploads. None marks a missing line.
UPLOAD_FILES = [
    [
        "sk_id_curr,target,ext_source_3,amt_income,cnt_children,"
        "has_car,segment,branch_code,fax,remarks",
        '1,0,0.5,2.5E+04,+2,TRUE,Everyday,007,,"say ""hi"", ok"',
        '1,0,0.5,2.5E+04,+2,TRUE,Everyday,007,,"say ""hi"", ok"',
        '2,1,.5,"12,500.00",two,false,"NA",#N/A N/A,None,c:\\scans\\',
        "3,0.0,5., 7,9223372036854775808,yes, NA",
        "",
        '4,0,0.1,1,1,true,x,1,,"cut off',
        '5,0,0.1,1,1,true,x,1,,in"side',
        '6,0,0.1,1,1,true,x,1,,"closed"early',
        "7,0,0.1,1,1,true,x,1,,fine,one too many",
        "NULL,0,-nan,Infinity,-9223372036854775808,1",
        " ",
        '"8","","1e-3","1d","-0","tRuE","""","","",",'
        + 'long, ""remark"" ' * 2000
        + '"',
    ],
    [
        '"remarks","ext_source_3","target","sk_id_curr","target"',
        "moved,0.25,1,1,0",
        "new,,,9",
    ],
    ["sk_id_curr,Target, ext_source_3", "1,1,0.9", '"broken'],
    ["sk_id_curr,target,ext_source_3"],
    ["", "2,0,0.3"],
    ['sk_id_curr,"target,ext_source_3', "2,0,0.3", ""],
    [None, "sk_id_curr,target,ext_source_3", "2,0,0.3"],
    [",NA,\u0663", "1,true,\u0663", "1.5,1,4"],
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all six tables as Parquet files."""
    rng = random.Random(11)
    train = [
        _generate_application(rng, applicant_id, False)
        for applicant_id in range(-3, 90)
    ]
    # One applicant ID appears in both application tables.
    test = [
        _generate_application(rng, applicant_id, True)
        for applicant_id in range(89, 130)
    ]
    loans = _loans(rng)
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for file_id, upload in enumerate(UPLOAD_FILES)
        for line_no, line in enumerate(upload, start=1)
        if line is not None
    ]
    tables = {
        "application_train": (train, APPLICATION_SCHEMA),
        "application_test": (test, APPLICATION_SCHEMA.remove(1)),
        "bureau": (loans, LOAN_SCHEMA),
        "bureau_balance": (_statements(rng), STATEMENT_SCHEMA),
        "bureau_updates": (_generate_changes(rng), CHANGE_SCHEMA),
        "application_csv": (lines, UPLOAD_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def _inject_missing(
    rng: random.Random, value: float, missing_rate: float = 0.2
) -> float | None:
    if rng.random() >= missing_rate:
        return value
    return rng.choice([None, math.nan]) if isinstance(value, float) else None


def _generate_application(rng: random.Random, applicant_id: int, is_test: bool) -> dict:
    credit_score = rng.random()
    target = int(rng.random() > 0.35 + credit_score * 0.7)
    income = (
        1e9
        if applicant_id == 20
        else rng.randint(100, 900) * (150.0 if is_test else 100.0)
    )
    car_age = _inject_missing(rng, rng.randint(0, 20), 0.5)
    return {
        "sk_id_curr": applicant_id,
        "target": target,
        "contract": "always the same",
        "segment": rng.choice(["shared", "Shared", None, "new" if is_test else "old"]),
        "income_source": None,
        "schooling": "seen when scoring" if is_test else None,
        "household": rng.choice(["alone", "couple"]),
        "dwelling": "rented" if target else rng.choice(["rented", "owned"]),
        "occupation": EDGE_CASE_STRINGS[applicant_id % len(EDGE_CASE_STRINGS)],
        "employer_sector": rng.choice(["farm", None]),
        "ext_source_1": _inject_missing(
            rng, rng.choice([0.0, -0.0, rng.random()]), 0.5
        ),
        "ext_source_2": credit_score,
        "ext_source_3": _inject_missing(
            rng, round(credit_score * 0.7 + rng.random() * 0.3, 1)
        ),
        "pilot_score": rng.random() if is_test else rng.choice([None, math.nan]),
        "amt_income": income,
        "twin": income,
        "offset": 1e6 + rng.randint(0, 40) / 4,
        "only_repaid": None if target else rng.random(),
        "days_employed": rng.choice([99999, -rng.randint(1, 9000)]),
        "car_age": car_age,
        "flag_car": int(car_age is not None),
        "flag_rare": int(applicant_id == 30),
        "flag_const": 1 + int(applicant_id == 100),
    }


def _generate_loan(rng: random.Random, loan_id: int, borrower_id: int | None) -> dict:
    return {
        "sk_id_bureau": loan_id,
        "sk_id_curr": borrower_id,
        "state": rng.choice(["Active", "active", "Closed ", "", None]),
        "currency": "only without a borrower" if borrower_id is None else "local",
        "kind": rng.choice(
            ["a.b", "back`tick", '"hi", ok', "${env:HOME}", "two\nlines", None]
        ),
        "days_opened": -rng.randint(1, 3000),
        "days_to_end": _inject_missing(rng, 2**31 - 1 - rng.randint(0, 10**9)),
        "days_closed": None,
        "days_overdue": 0,
        "amount": _inject_missing(rng, rng.randint(1, 10**6) / 4),
        "amount_owed": _inject_missing(rng, rng.randint(-100, 900) / 2),
        "amount_limit": _inject_missing(rng, 500.0, 0.8),
        "amount_arrears": _inject_missing(rng, rng.choice([0.0, 0.0, 12.5])),
        "disputed": rng.choice([True, False, None]),
    }


def _loans(rng: random.Random) -> list[dict]:
    """Generate skewed loans: about a third share one applicant, including a heavily duplicated row."""
    borrower_ids = (
        [SKEWED_APPLICANT_ID] * 80
        + [None] * 4
        + [rng.randint(-3, 140) for _ in range(220)]
    )
    loans = [
        _generate_loan(rng, loan_id, borrower_id)
        for loan_id, borrower_id in enumerate(borrower_ids, SKEWED_LOAN_ID)
    ]
    return loans + [loans[0]] * 48 + rng.sample(loans, 10)


def _statements(rng: random.Random) -> list[dict]:
    """Generate 2**n statements per loan, so proportions are exact and rounding cannot affect ties."""
    loan_ids = [SKEWED_LOAN_ID] * 512 + [None] * 8
    for loan_id in rng.sample(range(SKEWED_LOAN_ID + 1, SKEWED_LOAN_ID + 330), 200):
        loan_ids += [loan_id] * rng.choice([1, 2, 4, 8])
    return [_generate_statement(rng, loan_id) for loan_id in loan_ids]


def _generate_statement(rng: random.Random, loan_id: int | None) -> dict:
    short_offset = timedelta(microseconds=1)
    long_offset = timedelta(days=rng.randint(1, 200))
    received_at = BASE_TIMESTAMP - rng.choice(
        [timedelta(0), short_offset] + [long_offset] * 6
    )
    statuses = ["OK", "OK", "ok", "L1", None] + (
        ["PH"] if received_at == BASE_TIMESTAMP else []
    )
    return {
        "sk_id_bureau": loan_id,
        "month_offset": None if loan_id and loan_id % 11 == 0 else -rng.randint(0, 6),
        "status": "only without a loan" if loan_id is None else rng.choice(statuses),
        "balance": _inject_missing(
            rng, rng.randint(0, 999) / 2, float(not loan_id or loan_id % 3 == 0)
        ),
        "received_at": received_at,
    }


def _generate_changes(rng: random.Random) -> list[dict]:
    """Generate loan upserts and deletes with duplicates and tied timestamps at month boundaries."""
    timestamps = [
        BASE_TIMESTAMP + timedelta(days, 0, micros)
        for days in (31, 60)
        for micros in (-1, 0)
    ]
    changes = [
        {
            "change_id": change_id,
            "changed_at": rng.choice(timestamps),
            "withdrawn": rng.choice([True, False, None]),
            **_generate_loan(
                rng,
                loan_id,
                rng.choice([None, SKEWED_APPLICANT_ID, rng.randint(0, 150)]),
            ),
        }
        for change_id, loan_id in enumerate(
            [SKEWED_LOAN_ID] * 60 + rng.choices(range(1050, 1340), k=160)
        )
    ]
    return changes + rng.sample(changes, 20)
