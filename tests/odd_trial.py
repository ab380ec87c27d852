"""Generate a small trial dataset with many data quality issues. All ids, names and text are fake.

Values are sampled from short lists, so duplicate keys and ties are common. The data is skewed: one
subject and one site account for a third of the rows. Only the tables' key columns are always valid.
"""

import random
import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trialveil.sources.tables import (
    CATALOG_COLUMNS,
    CATALOG_TABLES,
    DEMOGRAPHICS,
    MASK_RULES,
    SUBJECT_TABLES,
)

NULL_FRACTION = 0.1
HOT_VALUES = {"usubjid": "T1-001", "siteid": 1}

IDS = [f"T1-{number:03d}" for number in range(1, 200)]
IDS += [
    "",
    " ",
    "-",
    "t1-002",
    "T1-003 ",
    "T1004",
    "Ť1-005",
    "the",
    "\U0001f600",
    "Ａ",
] * 4

DATE_TEXT = [
    *(
        "2021-03-01",
        "2021-3-9",
        "2020-02-29",
        "2023-12-30",
        "2019",
        "2022-7",
        " 2021-03-05 ",
    ),
    *(
        "2021-03-01T23:00",
        "2021-03-03 01:00:07.25",
        "2021-03-04Tnoon",
        "2021-03-04T24:00",
    ),
    *(
        "7/4/21",
        "31/12/68",
        "28/02/00",
        "27-FEB-2022",
        "1-jan-1999",
        "0999-12-30",
        "9999-12-31",
    ),
    *(
        "2021-02-30",
        "30/02/20",
        "12-Sept-2020",
        "01/02/2003",
        "2021-03-01\n",
        "",
        " ",
        "unknown",
    ),
]
NUMBER_TEXT = [
    *(
        "7",
        "45",
        "75",
        "049.7",
        " 90 ",
        "-5",
        "-0.5",
        "+12",
        "2147483647",
        "2147483648",
    ),
    *("", " ", ">89", "45,5", "45 y", "1e2", "NaN", "45d", ".5", "5.", "٤٥"),
]
FREE_TEXT = [
    *(
        "",
        "  ",
        "headache",
        " Headache ",
        "felt sick",
        'said "ouch",\r\nthen left\\',
        "#1 ☃",
    ),
    *(
        "see T1-001, t1-001 and T1-002.",
        "xT1-001 T1-0011 T1004\nT1-003",
        "the end: éT1-007é",
    ),
]

TEXT_VALUES_BY_COLUMN = {
    ("usubjid", "prior_usubjid"): IDS,
    ("studyid",): ["T1", "T2", "t1", "", "a/b=c"],
    ("sex",): ["M", "F", "M", "F", "m", "F ", "U", "Male", ""],
    ("race",): ["Asian", "Asian", "White", "asian", "Asian ", ""],
    ("country",): ["NOR"],
    ("dthfl", "aeser"): ["Y", "N", "y", ""],
    ("lbstat",): ["FINAL", "CORRECTED", "CANCELLED", "cancelled"],
    ("age", "siteid", "lborres"): NUMBER_TEXT,
    ("rficdtc", "rfstdtc", "rfendtc", "brthdtc", "dthdt"): DATE_TEXT,
    ("aestdtc", "aeendtc", "aedtc", "lbdtc"): DATE_TEXT,
    ("aeterm", "aeout", "narrative", "lbcomm", "ethnic"): FREE_TEXT,
}
DEFAULT_TEXT_VALUES = ["A", "B", "a ", "Ünï", ""]

TYPED_VALUES = {
    pa.types.is_int64: [2, 3, -1, 2**31 - 1, 2**31],
    pa.types.is_integer: [-5, 0, 1, 2, 3, 18, 40, 41, 55, 69, 70, 71, 90, 999],
    pa.types.is_decimal: [
        Decimal(text) for text in ("0", "-0.5", "45.9", "70", "9999.9")
    ],
    pa.types.is_floating: [-0.5, 69.99, 70.0, 1e10, float("nan"), float("inf")],
    pa.types.is_boolean: [True, False],
    pa.types.is_date: [
        date(1900, 1, 1),
        date(2020, 2, 26),
        date(2021, 3, 1),
        date(2023, 12, 30),
    ],
    pa.types.is_timestamp: [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2021, 3, 14, 2, 30, 0, 120000),
        datetime(2023, 1, 1),
        datetime(2023, 12, 31, 23, 59, 59),
        datetime(2024, 1, 1),
    ],
}


def write_tables(output_dir: Path, like: str, n_rows: int) -> str:
    """Write random tables using the schemas and masking rules in the ``like`` folder."""
    for name in (MASK_RULES, CATALOG_TABLES, CATALOG_COLUMNS):
        shutil.copyfile(f"{like}/{name}.parquet", output_dir / f"{name}.parquet")
    for name in SUBJECT_TABLES:
        rng = random.Random(name)
        schema = pq.read_schema(f"{like}/{name}.parquet")
        rows = [_random_row(schema, row_index, rng) for row_index in range(n_rows)]
        if name != DEMOGRAPHICS:
            rows += rng.sample(rows, n_rows // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _random_row(schema: pa.Schema, row_index: int, rng: random.Random) -> dict:
    keys = {
        "dm_id": row_index,
        "ae_id": row_index,
        "result_id": row_index // 3,
        "revision": row_index % 3 + 1,
        "received_at": rng.choice(TYPED_VALUES[pa.types.is_timestamp]),
    }
    return {
        field.name: keys.get(field.name, _random_value(field, rng)) for field in schema
    }


def _random_value(field: pa.Field, rng: random.Random):
    if field.name in HOT_VALUES and rng.random() < 1 / 3:
        return pa.scalar(HOT_VALUES[field.name]).cast(field.type).as_py()
    if rng.random() < NULL_FRACTION:
        return None
    for matches_type, values in TYPED_VALUES.items():
        if matches_type(field.type):
            return rng.choice(values)
    return rng.choice(
        next(
            (
                TEXT_VALUES_BY_COLUMN[names]
                for names in TEXT_VALUES_BY_COLUMN
                if field.name in names
            ),
            DEFAULT_TEXT_VALUES,
        )
    )
