"""Generate a small dataset of edge-case rows.

All data is synthetic, including the chat messages, names, emails and malformed lines.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import text_of

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_EXPORT_SCHEMA = pa.schema({"line_id": pa.int64(), "doc": pa.string()})

SCHEMAS = {
    "conversation_export": pa.schema(
        {"line_id": pa.int64(), "tenant_id": pa.int64(), "doc": pa.string()}
    ),
    "conversation_changes": pa.schema(
        {
            "change_id": pa.int64(),
            "tenant_id": pa.int64(),
            "op": pa.string(),
            "op_time": _UTC_TIMESTAMP,
            "received_at": _UTC_TIMESTAMP,
            "doc_id": pa.string(),
            "doc": pa.string(),
            "set_fields": pa.string(),
            "unset_fields": pa.list_(pa.string()),
        }
    ),
    "call_feed": pa.schema(
        {
            "line_id": pa.int64(),
            "tenant_id": pa.int64(),
            "received_at": _UTC_TIMESTAMP,
            "doc": pa.string(),
        }
    ),
    "user_export_old": _EXPORT_SCHEMA,
    "user_export_new": _EXPORT_SCHEMA,
    "server_dump": pa.schema(
        {
            "line_id": pa.int64(),
            "db_name": pa.string(),
            "collection_name": pa.string(),
            "doc": pa.string(),
        }
    ),
    "staged_tickets": pa.schema(
        {
            "_id": pa.string(),
            "tenant_id": pa.int64(),
            "conversation_id": pa.string(),
            "opened_at": _UTC_TIMESTAMP,
            "closed_at": _UTC_TIMESTAMP,
            "priority": pa.int32(),
            "subject": pa.string(),
            "refund": pa.decimal128(18, 2),
            "sentiment": pa.float64(),
            "reopened": pa.bool_(),
            "assignee": pa.struct({"team": pa.string(), "agent": pa.string()}),
            "tags": pa.list_(pa.string()),
            "history": pa.list_(
                pa.struct({"state": pa.string(), "changed_at": _UTC_TIMESTAMP})
            ),
            "digest": pa.binary(),
        }
    ),
    "tenants": pa.schema(
        {
            "tenant_id": pa.int64(),
            "tenant_name": pa.string(),
            "plan_name": pa.string(),
            "retention_days": pa.int32(),
        }
    ),
}

START_TIME = datetime(2025, 4, 27, tzinfo=UTC)

MALFORMED_LINES = [
    "",
    "   ",
    "[]",
    "17",
    "null",
    '"text"',
    '{"_id":"cut',
    '{"_id":"tail"} tail',
    '{"_id":"one"}{"_id":"two"}',
    '{"_id":"one"},{"_id":"two"}',
    "{'_id':'quotes'}",
    '{"_id":"nan","score":NaN}',
    '{"_id":"comma",}',
]

INVALID_TAGS = [
    {"$numberInt": "12ms"},
    {"$numberLong": ""},
    {"$numberLong": "9223372036854775808"},
    {"$numberDouble": "1d"},
    {"$numberDecimal": "n/a"},
    {"$date": "never"},
    {"$date": "2025-02-30T00:00:00Z"},
    {"$date": "2025-03-01T00:00:00"},
    {"$date": {"$numberLong": "soon"}},
    {"$oid": "undefined"},
    {"$oid": 7},
    {"$binary": {"base64": "***", "subType": "00"}},
]

# Values injected into fields to simulate type mismatches.
MIXED_TYPE_VALUES = [
    None,
    True,
    4,
    4.0,
    4.5,
    "4",
    "",
    '{"$numberInt":"4"}',
    [],
    ["a", None, [1]],
    {},
    {"x": {"$numberInt": "1"}},
    {"$numberInt": "4", "unit": "ms"},
    {"$timestamp": {"t": 1}},
    {"$numberLong": "4"},
    {"$numberDouble": "NaN"},
    {"$numberDecimal": "4.00"},
    {"$date": {"$numberLong": "-86400001"}},
    {"$binary": {"base64": "AQI=", "subType": "00"}},
    *INVALID_TAGS,
]

TEXTS = [
    "",
    " padded ",
    'a "quote", a \\ too',
    "two\r\nlines\n",
    "größe 数据 😀",
    "\\N",
    "#1 ${x}",
]

IDS = [
    *({"$oid": f"{n:024x}"} for n in range(40)),
    f"{3:024x}",
    7,
    "7",
    {"$numberLong": "9007199254740993"},
    "guest",
    " Guest",
    "",
    "😀",
    "￮",
    {"site": "XA", "no": 1},
    {"no": 1, "site": "XA"},
    1.5,
]

TENANTS = [1, 1, 1, 2, 3, 4, 99, None]


class _DataGenerator(random.Random):
    def time(self, days: float = 8) -> datetime:
        return START_TIME + timedelta(minutes=15 * self.randrange(int(days * 96)))

    def date(self, timestamp: datetime | None = None) -> dict:
        timestamp = timestamp or self.time()
        encodings = [
            timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z"),
            (timestamp + timedelta(hours=5, minutes=30))
            .isoformat()
            .replace("+00:00", "+05:30"),
            {"$numberLong": str(int(timestamp.timestamp() * 1000))},
        ]
        return {"$date": self.choice(encodings)}

    def integer(self, low: int, high: int) -> object:
        n = self.randint(low, high)
        return self.choice([n, {"$numberInt": str(n)}, {"$numberLong": str(n)}])

    def some(self, factory, max_items: int = 3) -> list:
        return [
            self.choice(MIXED_TYPE_VALUES) if self.random() < 0.1 else factory()
            for _ in range(self.randint(0, max_items))
        ]

    def spoil(self, document: dict, share: float = 0.2) -> dict:
        """Return a copy with random fields dropped or replaced by mixed-type values."""
        corrupted = {}
        for name, value in document.items():
            random_value = self.random()
            if random_value > share / 3:
                corrupted[name] = (
                    value if random_value > share else self.choice(MIXED_TYPE_VALUES)
                )
        return corrupted

    def message(self) -> dict:
        attachment = {
            "name": "a.png",
            "bytes": 1,
            "digest": {"$binary": {"base64": "", "subType": "00"}},
        }
        return self.spoil(
            {
                "role": self.choice(
                    ["user", "user", "assistant", "agent", "tool", "User"]
                ),
                "text": self.choice(TEXTS),
                "sent_at": self.date(self.time(days=0.15)),
                "tokens": self.integer(0, 9),
                "attachments": self.some(lambda: attachment, 2),
            }
        )

    def conversation(self) -> dict:
        names = ["plan", "Plan", "a.b", "", "it's `x` ${y}", "größe"]
        return self.spoil(
            {
                "_id": self.choice(IDS),
                "user_id": self.choice(IDS[30:]),
                "parent_id": self.choice(IDS),
                "created_at": self.date(self.time(days=20)),
                "updated_at": self.date(
                    self.choice([self.time(), START_TIME + timedelta(days=3)])
                ),
                "channel": self.choice(["web", " Web", "voice"]),
                "lang": "en",
                "status": self.choice(
                    ["open", "resolved", "abandoned", "escalated", "Escalated"]
                ),
                "segment": self.choice(["billing", "presales"]),
                "rating": self.integer(1, 5),
                "tags": self.some(
                    lambda: self.choice([*"abcdefÄä", " A ", "  ", "a\t"]), 6
                ),
                "client": self.spoil({"app": "desk", "geo": {"point": [1.5, 2]}}),
                "attrs": {
                    name: self.choice(MIXED_TYPE_VALUES + IDS[:3])
                    for name in self.sample(names, 3)
                },
                "messages": self.some(self.message, 9),
                "line_id": "a field named like a column",
            }
        )

    def call(self) -> dict:
        def generate_tool_call() -> dict:
            return self.spoil(
                {"name": "search", "ms": self.integer(0, 99), "ended_at": self.date()}
            )

        costs = [
            "0.10",
            "-2",
            "1E-3",
            "0.0000000000000000005",
            "123456789012345678901.5",
        ]
        tokens = {
            name: self.integer(-1, 9) for name in ("input_tokens", "output_tokens")
        }
        started_at = self.choice(
            [self.time(days=0.2), self.time(), datetime(1969, 12, 31, 23, tzinfo=UTC)]
        )
        return self.spoil(
            {
                "_id": self.choice(IDS),
                "conversation_id": self.choice(IDS[34:]),
                "started_at": self.date(started_at),
                "model": self.choice(["small", "Small", ""]),
                "status": self.choice(["ok", "error", "timeout"]),
                "latency_ms": self.choice([self.integer(0, 9), 0.1, 1e30]),
                "score": {
                    "$numberDouble": self.choice(
                        ["0.5", "0.50", "5E-1", "NaN", "-Infinity"]
                    )
                },
                "cost": {"$numberDecimal": self.choice(costs)},
                "trace": {"$binary": {"subType": "00", "base64": "q83v" * 30}},
                "streamed": False,
                "usage": self.spoil(tokens),
                "tools": self.some(generate_tool_call, 2),
            },
            share=0.1,
        )

    def user(self) -> dict:
        name = self.choice(["ada", "Ada", "ÄDA", "äda", *(f"u{n}" for n in range(40))])
        return self.spoil(
            {
                "_id": self.choice(IDS),
                "name": self.choice(TEXTS),
                "email": self.choice(
                    [f"{name}@mail.example", f" {name}@MAIL.example ", " ", "d1"]
                ),
                "devices": self.some(
                    lambda: self.choice(["", *(f"d{n}" for n in range(50))]), 2
                ),
                "signup_at": self.date(self.time(days=12)),
                "updated_at": self.date(),
                "born_at": self.date(datetime(1961, 4, 12, 6, 7, tzinfo=UTC)),
                "verified": True,
                "level": self.integer(1, 3),
                "credit": self.choice([12, 12.5, {"$numberDouble": "Infinity"}]),
                "address": self.spoil({"city": self.choice(TEXTS), "country": "XA"}),
            }
        )

    def texts(self, documents: list[dict]) -> list[str]:
        """Return shuffled JSON lines with varied formatting, duplicates and malformed records."""
        lines = [
            json.dumps(document, ensure_ascii=self.random() < 0.5)
            for document in documents
        ]
        lines += [*lines[:3], f" {lines[3]} ", "{}", *MALFORMED_LINES]
        return self.sample(lines, len(lines))


# (old, new) exports of the same user. Each pair is either equivalent but serialized differently,
# or contains a small change.
_DOCUMENT_EDITS = [
    (
        {"n": 1, "o": {"a": 1, "b": 2}},
        {"o": {"b": 2.0, "a": {"$numberDecimal": "1.00"}}, "n": 1},
    ),
    (
        {"n": {"$numberDouble": "NaN"}, "z": 0},
        {"z": -0.0, "n": {"$numberDouble": "NaN"}},
    ),
    ({"n": 9007199254740992}, {"n": 9007199254740993}),
    ({"n": 100}, {"n": 10}),
    (
        {"d": {"$date": "1970-01-01T01:00:01+01:00"}},
        {"d": {"$date": {"$numberLong": "1000"}}},
    ),
    ({"a": None, "o": {"x": None}}, {"b": {"$date": "never"}, "o": {}}),
    ({"o": {}}, {"o": None}),
    ({"l": [1, 2], "L": [None]}, {"l": [2, 1], "L": [{"$oid": "no"}]}),
    ({"l": [1, None]}, {"l": [1]}),
    ({"s": "1", "t": True}, {"s": 1, "t": "True"}),
    ({"k": {"$oid": "a" * 24}}, {"k": "a" * 24}),
    ({"a.b": 1}, {"a": {"b": 1}}),
]

_COLLECTIONS = {
    ("app", "no_documents"): [None],
    ("app", "no_fields"): [{}, {}, None],
    ("app", "only_damaged"): MALFORMED_LINES[:3],
    ("app", "keys"): [
        {"_id": key} for key in [*IDS[38:], *MIXED_TYPE_VALUES, 12345678901234567890]
    ]
    + [{"_ID": 1}],
    ("app", "names"): [
        {"a": 1, "A": "x", "a_2": 2, "": 3, "o": {"k": 1, "K": [{"z": 1, "Z": 2}]}},
        {
            "full name": "x",
            "utm.source": {"id": 1},
            "utm": "y",
            "`it's` ${env:HOME}": 1,
            "ä": 1,
            "Ä": 2,
        },
        '{"half \\ud83d": 1}',
    ],
    ("app", "kinds"): [
        {
            "n": 1,
            "d": 1,
            "s": "x",
            "m": {"x": 1},
            "e": [],
            "o": {},
            "z": None,
            "g": [[1], []],
        },
        {
            "n": 2.5,
            "d": {"$numberDecimal": "2.5"},
            "s": IDS[0],
            "m": [1],
            "g": [[None, 2.5]],
        },
        {
            "n": {"$numberDecimal": "3"},
            "rare": {"deep": [{"er": [{"$date": "2025-01-01T00:00:00Z"}]}]},
        },
    ],
    ("other", "kinds"): [{"_id": 1}, {"_id": 1}, None],
    ("other", "bad_tags"): [
        {"fine": 1},
        {"l": [{"o": INVALID_TAGS[0]}]},
        {"t": INVALID_TAGS[5]},
    ],
    ("other", "_hidden"): [{"$oid": "a document, not a tag"}],
    ("other", "with-hyphen"): [{"a": 1}, "cut {"],
    ("Other", "a/b.c*"): [{"a": 1}],
    ("", ".."): [{"a": 1}],
}


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of each table, keyed by table name."""
    gen = _DataGenerator(seed)
    parent_chain = [{"_id": f"link{n}", "parent_id": f"link{n + 1}"} for n in range(40)]
    export = gen.texts([gen.conversation() for _ in range(90)] + parent_chain)

    users = [gen.user() for _ in range(50)]
    edited = [
        {**gen.user(), "updated_at": gen.date(gen.time(days=14)), "Name": 1}
        for _ in range(30)
    ]
    shuffled_ids = gen.sample(range(30), 30)
    linked = [
        {"_id": f"link{n}", "devices": [f"c{i}", f"c{i + 1}"]}
        for i, n in enumerate(shuffled_ids)
    ]
    before, after = (
        [{"_id": f"e{n}", **pair[side]} for n, pair in enumerate(_DOCUMENT_EDITS)]
        for side in (0, 1)
    )

    calls = [*gen.texts([gen.call() for _ in range(140)]), None]
    feed = [(n, gen.choice(TENANTS), gen.time(), text) for n, text in enumerate(calls)]
    feed.append(
        (
            -1,
            1,
            START_TIME - timedelta(days=40),
            text_of({"_id": 7, "cost": 1, "usage": {"n": [1]}}),
        )
    )

    dump = [
        (*names, text_of(doc)) for names, docs in _COLLECTIONS.items() for doc in docs
    ]
    return {
        "conversation_export": [
            (n, gen.choice(TENANTS), text) for n, text in enumerate(export)
        ],
        "conversation_changes": _generate_changes(gen),
        "call_feed": feed + gen.choices(feed, k=15),
        "user_export_old": list(
            enumerate(gen.texts([*users, *before, {"pager": "1"}]))
        ),
        "user_export_new": list(
            enumerate(gen.texts(users[10:] + edited + linked + after))
        ),
        "server_dump": [(n, *row) for n, row in enumerate(dump)],
        "staged_tickets": [_generate_ticket(gen, n) for n in range(110)],
        "tenants": [
            (1, "A", "free", 30),
            (2, "A", None, 0),
            (3, None, "Free", None),
            (4, "", "", 2**31 - 1),
        ],
    }


def write(folder: Path, rows: dict[str, list[tuple]]) -> str:
    """Write each table to ``folder`` as Parquet. Tables missing from ``rows`` are written empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _generate_changes(gen: _DataGenerator) -> list[tuple]:
    ids = [*(f"{n:024x}" for n in range(12)), "7", "7", "7", "", "new", "newer", None]
    rows = []
    for n in range(-5, 220):
        full_doc = gen.conversation()
        set_fields = {name: full_doc[name] for name in full_doc if gen.random() < 0.4}
        rows.append(
            (
                n * 1000,
                gen.choice(TENANTS),
                gen.choice(
                    ["update"] * 6 + ["insert", "replace", "delete", "noop", "UPDATE"]
                ),
                START_TIME + timedelta(seconds=n // 3),
                gen.time(days=1),
                gen.choice(ids),
                text_of(
                    gen.choice([full_doc] * 4 + [None, gen.choice(MALFORMED_LINES)])
                ),
                text_of(
                    gen.choice(
                        [set_fields] * 4
                        + [{"Status": 1, "op": 2}, None, '{"status":"x"} y']
                    )
                ),
                gen.choice(
                    [
                        None,
                        [],
                        [None],
                        ["status"],
                        ["rating", None, "never_set"],
                        ["_id"],
                    ]
                ),
            )
        )
    return rows + gen.choices(rows, k=20)


def _generate_ticket(gen: _DataGenerator, n: int) -> tuple:
    def generate_timestamp() -> datetime | None:
        just_before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_500, tzinfo=UTC)
        return gen.choice(
            [None, gen.time() + timedelta(microseconds=120_999), just_before_epoch]
        )

    return (
        gen.choice(["t", "T", " ", "é", "😀", "￮"]) + str(n),
        gen.choice(TENANTS),
        gen.choice([None, "7", "", "nowhere", f"{n:024x}"]),
        generate_timestamp(),
        None,
        gen.choice([None, 1, 3, 4]),
        gen.choice([None, *TEXTS]),
        gen.choice(
            [None, Decimal("0.00"), Decimal("-0.05"), Decimal("9999999999999999.99")]
        ),
        gen.choice([None, 0.0, -0.0, 1e-7, float("nan"), float("-inf")]),
        gen.choice([None, True, False]),
        gen.choice([None, {}, {"team": ""}, {"team": 'a,"b"', "agent": "x"}]),
        gen.choice([None, [], [None], ["a", "a", ""]]),
        gen.choice(
            [
                None,
                [],
                [None],
                [{"state": "new", "changed_at": generate_timestamp()}, {}],
            ]
        ),
        gen.choice([None, b"", bytes(range(200))]),
    )
