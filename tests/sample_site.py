"""Handwritten test data. All IDs, malformed lines and corrupted values are synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from covisit.functions.store_format import KEY_PREFIX

FIRST_DAY = date(2024, 2, 22)
DAY = date(2024, 3, 1)

_TEXT = pa.string()
_NUMBER = pa.int64()
_DATE = pa.date32()
SCHEMAS = {
    "access_log": {
        "user_id": _TEXT,
        "city_id": _TEXT,
        "project_id": _TEXT,
        "log_date": _DATE,
        "event_time": pa.timestamp("us", "UTC"),
        "channel": _TEXT,
        "referrer": _TEXT,
    },
    "raw_log_lines": {"log_date": _DATE, "raw_line": _TEXT},
    "listings": {
        "listing_id": _NUMBER,
        "city_id": _NUMBER,
        "project_no": _NUMBER,
        "title": _TEXT,
        "price": pa.int32(),
        "price_type": _TEXT,
        "features": pa.list_(pa.float64()),
    },
    "rec_store": {"store_key": _TEXT, "store_value": _TEXT},
    "corpus_lines": {"line_id": _NUMBER, "line_text": _TEXT},
}


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(
    output_dir: Path, rows_by_table: dict[str, list[tuple]], base_dir: str | None = None
) -> str:
    """Write all five tables as Parquet, appending `rows_by_table` to the rows from `base_dir`, if given."""
    for name in SCHEMAS:
        table = arrow_table(name, rows_by_table.get(name, []))
        if base_dir:
            table = pa.concat_tables(
                [pq.read_table(f"{base_dir}/{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def view(
    user_id: str | None,
    city: int,
    project: int,
    day: date = DAY,
    channel: str | None = "WEB",
) -> tuple:
    """Build a well-formed access log row."""
    return (
        user_id,
        str(city),
        f"100000{project:08d}",
        day,
        datetime(*day.timetuple()[:3], 12, tzinfo=UTC),
        channel,
    )


def log_line(row: tuple) -> tuple[date, str]:
    """Convert an access log row to its log date and raw JSON line."""
    return row[3], json.dumps({"userId": row[0], "cityId": row[1], "projectId": row[2]})


def encode_store_value(*entries: tuple) -> str:
    """Serialize `(city, project, score)` entries as a JSON store value."""
    return json.dumps(
        [
            {"item": {"cityid": c, "projectId": p}, "value": score}
            for c, p, score in entries
        ]
    )


def random_visits(seed: int, n_users: int = 70) -> set[tuple[str, int, int]]:
    """Generate visits with a hot item, overlapping crawlers, a disconnected component and single-item users."""
    rng = random.Random(seed)
    items = [
        (city, project)
        for city, n_projects in ((1, 36), (2, 14), (3, 4))
        for project in range(n_projects)
    ]
    visits = {
        (f"u{n}", *item)
        for n in range(n_users)
        for item in rng.sample(items[10:], rng.randint(1, 4))
    }
    visits |= {(f"u{n}", 1, 20) for n in range(0, n_users) if n % 4}
    visits |= {("crawler", *item) for item in items[:45]}
    visits |= {
        (f"spider{n}", *item) for n in range(2) for item in rng.sample(items[14:], 15)
    }
    visits |= {("circle-a", 2, 100), ("circle-a", 2, 101), ("circle-b", 2, 101)}
    return visits | {("loner", 2, 200), ("other loner", 2, 200), ("u1", 9, 1)}


def generate_log_rows(visits: set[tuple[str, int, int]], seed: int = 0) -> list[tuple]:
    """Generate one to three access log rows per visit, on random dates in a 14-day window."""
    rng = random.Random(seed)
    return [
        view(*visit, FIRST_DAY + timedelta(rng.randrange(14)))
        for visit in sorted(visits)
        for _ in range(rng.randint(1, 3))
    ]


INVALID_NUMBERS = [
    "",
    "+7",
    "-7",
    "7.0",
    "7e0",
    " 7",
    "7 ",
    "7\n",
    "7_1",
    "７",
    "seven",
    "2147483648",
    "9" * 40,
]
_SAMPLE_FEATURES = [0.5, -0.25, 0.0, 1.0, 0.125, -1.0, 0.75, 0.25, -0.5]

EDGE_CASE_ROWS = {
    "access_log": [
        *(("odd", "7", f"100007{number}", DAY) for number in INVALID_NUMBERS),
        *(("odd", number, "10000700000088", DAY) for number in INVALID_NUMBERS),
        (None, None, None, DAY),
        (None, None, "1", FIRST_DAY),
        (None, "7", "10000788", DAY),
        ("odd", "7", " 10000788", DAY),
        *(
            ("odd", "7", f"2000070{suffix}", DAY)
            for suffix in ("-0", "+012", -(2**63), 2**63)
        ),
        ("odd", "0" * 30 + "7", "1é😀\nxy" + "0" * 30 + "88", DAY),
        *(
            view(user_id, 7, 88, channel=None)
            for user_id in ("", " ", "0", "Odd", "odd ", "ü" * 300)
        ),
        *(
            view("", city, project, channel="web")
            for city, project in ((0, 0), (0, 1), (2**31 - 1, 2**31 - 1))
        ),
        *[view("repeater", 900, 1)] * 5,
        view("long ago", 8, 1, date(1999, 12, 31)),
        (
            "before 1970",
            "8",
            "1000001",
            DAY,
            datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        ),
        *(view("fifty", 901, project) for project in range(50)),
        *(view("fifty-one", 901, project) for project in range(20, 71)),
    ],
    "raw_log_lines": [
        (DAY, line)
        for line in [
            "",
            " \t ",
            "\N{NO-BREAK SPACE}",
            "null",
            "7",
            '"text"',
            "{}",
            "[]",
            '[{"userId":"a","cityId":7,"projectId":"10000788"}]',
            '{"userId":"a","cityId":7,"projectId":"10000788"',
            '{"userId":"a","cityId":7,"projectId":"10000788"} and more',
            '{"userId":"a","cityId":7,"projectId":"10000788"}]',
            '{"userId":"a"}{"userId":"b"}',
            '{"userId":"a"},{"userId":"b"}]',
            "{'userId':'a','cityId':7,'projectId':'10000788'}",
            '\t{ "projectId" : 10000788 , "cityId" : "007" , "userId" : 12 }  ',
            '{"userId":"","cityId":7,"projectId":"10000788"}',
            '{"\\u0075serId":"\\u00fc\\n\\"","cityId":"\\u0037","projectId":"10000788"}',
            '{"userid":"a","CITYID":7,"projectId":"10000788"}',
            '{"from":{"userId":"a","cityId":7,"projectId":"10000788"}}',
            '{"userId":true,"cityId":7.0,"projectId":10000700000088.5}',
            '{"userId":{"a":[1,2]},"cityId":[7],"projectId":"10000788"}',
            '{"userId":null,"cityId":null,"projectId":"1"}',
        ]
    ],
    "listings": [
        (10**12, None, None, None, None, None, None),
        (10**12 + 1, None, 1, "", 0, "PriceUnknown", _SAMPLE_FEATURES),
        (
            10**12 + 2,
            8,
            None,
            ' "quoted" \\ / \b\f\n\r\t \x00\x1f\x7f 楼盘 😀  ',
            -1,
            "",
            _SAMPLE_FEATURES,
        ),
        (
            10**12 + 3,
            8,
            1,
            "listed again",
            1,
            "PricePerSQM",
            [3 * x for x in _SAMPLE_FEATURES],
        ),
        (-1, 2**40, 2**40, "far away", 1, "PricePerHouse", _SAMPLE_FEATURES),
        (
            -2,
            2**40,
            2**40 + 1,
            "its neighbour",
            1,
            "PricePerHouse",
            [-x for x in _SAMPLE_FEATURES],
        ),
        *(
            (-10 - n, 8, 12, "unusable features", 1, None, features)
            for n, features in enumerate(
                [
                    [],
                    _SAMPLE_FEATURES[:8],
                    [*_SAMPLE_FEATURES, 1.0],
                    *(
                        [*_SAMPLE_FEATURES[:8], invalid]
                        for invalid in (None, float("nan"), float("-inf"))
                    ),
                ]
            )
        ),
        *((10**13 + n, 901, n, "all zero", 1, None, [0.0] * 9) for n in range(13)),
    ],
    "rec_store": [
        *(
            (f"{KEY_PREFIX}{suffix}", "[]")
            for suffix in ("", "7", "07^88", "7^88^1", "7^88\n", "-7^1", "2147483648^1")
        ),
        (KEY_PREFIX[:-1], "[]"),
        (f" {KEY_PREFIX}7^88", "[]"),
        (f"{KEY_PREFIX}0^0", encode_store_value((0, "1", 1))),
        *(
            (f"{KEY_PREFIX}901^{project}", value)
            for project, value in enumerate(
                [
                    encode_store_value((901, "0", 0.5)),
                    encode_store_value(
                        (901, "01", 1e-7), (901, "x", "0.5"), (901, "", None)
                    ),
                    encode_store_value((901, "5", 0.5), (901, "5", 0.5)),
                    encode_store_value((902, "5", 0.5)),
                    encode_store_value(*((901, str(n), 0.5) for n in range(100, 111))),
                    *(
                        encode_store_value((city, "5", 0.5))
                        for city in ("901", 901.0, 2**31, None)
                    ),
                    encode_store_value((901, 5, 0.5)),
                    encode_store_value((901, "5", 0.5))[:-1],
                    encode_store_value((901, "5", 0.5))[1:-1],
                    encode_store_value((901, "5", 0.5)) + " and more",
                    encode_store_value((901, "5", 0.5))[:-1] + ",7]",
                    *("", "[]", " [ ] ", "null", "[null]", "[[]]", "[],[]"),
                ]
            )
        ),
    ],
    "corpus_lines": list(
        enumerate(
            [
                "",
                " ",
                "   ",
                " a",
                "a  b ",
                "a\tb \t",
                "a\N{NO-BREAK SPACE}b\N{IDEOGRAPHIC SPACE} ",
                "A a: :1 é é 😀",
            ],
            start=10**9,
        )
    ),
}
