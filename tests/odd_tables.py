"""Generate a small random dataset with low-cardinality keys and timestamps to cover every kind of tie.

All names and texts are synthetic, and many payloads are intentionally malformed.
"""

import json
import math
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.builders import (
    make_arrow_table,
    at,
    make_chat_line,
    message,
    product,
    make_tagged_payload,
)
from topicmill.moderation.delivery import TOPICS
from topicmill.moderation.replay import LOGGED_TOPICS
from topicmill.sources import inputs

USERS = ["hot", "hot", "hot", "ann", "Ann", "ann ", "", "юля", "\uffff", "🙂", None]
WORDS = ["bad", "Bad", "bad_x", "caf", "x1", "плохо", "two words", "", None]
TEXT_PIECES = [
    "bad",
    "Bad",
    "bad_x",
    "badly",
    "café",
    "x1",
    "плохо",
    " ",
    " ",
    "\n",
    "!",
    '"',
    "\\",
    "$1",
    "\x01",
    "🙂",
]
NAMES = [
    "Lamp",
    "Lamp",
    "Lamp",
    "Lamp mini",
    "lamp",
    "Чайник",
    "Чайник 🙂",
    "a%b",
    "abab",
    "line\nbreak",
    "",
    "Sofa",
]
TERMS = [
    *NAMES[:7],
    "La",
    "Чай",
    "%",
    "_",
    ".*",
    "ab",
    "",
    " Lamp",
    "🙂",
    "line\nb",
    "a\tb\r%0A",
    "nothing",
    None,
]
CATEGORIES = [
    "light",
    "light",
    "kitchen",
    "Kitchen",
    "null",
    "",
    "garden",
    "toys",
    None,
]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{",
    "{'a': 1}",
    "{} {}",
]
METRICS = [
    *["up"] * 6,
    *["log_size_bytes", "partition_replicas", "source_records_written_total"] * 2,
    *[
        "log_segments",
        "partition_under_min_isr",
        "topic_bytes_in_rate",
        "consumer_records_lag",
        "consumer_bytes_rate",
    ],
    *[
        "heap_bytes",
        "non_heap_bytes",
        "gc_time_ms_total",
        "cpu_load",
        "replication_max_lag",
        "fetcher_bytes_rate",
    ],
]
LABEL_VALUES = {
    "env": ["prod", "prod", "prod", "тест/1", "007", "", None],
    "job": ["broker", "broker", "broker", "consumer"],
    "instance": ["a", "b", "c", ""],
    "topic": ["t", "t", "u", None],
    "partition": ["0", "1"],
    "type": ["used", "used", "max"],
    "aggregate": ["OneMinute", "OneMinute", "Mean"],
}
OBJECT_NAMES = [
    "d:a=1",
    "d:a=1,b=2",
    "d:b=2,a=1",
    "d:a=1,a=1",
    "d:c=x:y",
    "D:a=1",
    "e:k=é🙂",
]
MALFORMED_OBJECT_NAMES = ["d:", ":a=1", "d", "", None]
CONFLICTING_LABELS = [("A", "1"), ("a", "2"), ("a", "$9")]
RULES = [
    (1, "allow", "d:b=2,a=1", None, None, None, None, None, None),
    (2, "allow", "d:*", None, None, None, None, None, None),
    (3, "allow", "e:*", None, None, None, None, None, None),
    (4, "deny", "d:a=1", None, None, None, None, None, None),
    (5, "deny", "e:", None, None, None, None, None, None),
    (6, "allow", None, None, None, None, None, None, None),
    (7, "rename", "(unclosed", "never", None, None, None, None, None),
    (8, "rename", None, "never", None, None, None, None, None),
    (
        9,
        "rename",
        r"<>(\w+): (.*)",
        "Info-$1",
        [("$1", "$2"), None, ("", "x"), ("e", None)],
        "GAUGE",
        1.0,
        None,
        None,
    ),
    (
        10,
        "rename",
        "<>(peak_[a-z0-9_]+)",
        "it's ${x} $1$7$0",
        CONFLICTING_LABELS,
        "",
        None,
        0.5,
        True,
    ),
    (
        11,
        "rename",
        r"k=(.+?)(z)?><>",
        None,
        [("n$1", "$1$2\\"), ("n", "$12")],
        None,
        None,
        None,
        False,
    ),
    (12, "rename", "Count$", "count", [], "COUNTER", None, math.inf, False),
    (13, "comment", "d:*", None, None, None, None, None, None),
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    """Write one Parquet file per input table."""
    random = Random(seed)
    tables = {
        inputs.DIRECT_MESSAGES: _make_topic_rows(
            random,
            [(random.choice(USERS), _random_message(random)) for _ in range(250)],
        ),
        inputs.BLOCK_LIST_UPDATES: _make_topic_rows(
            random,
            [(random.choice(USERS), _random_block_list(random)) for _ in range(120)],
        ),
        inputs.BLOCKED_WORD_UPDATES: _make_topic_rows(
            random,
            [_pick_one_from_each(random, WORDS, ["x", "", None]) for _ in range(60)],
        ),
        inputs.TOPIC_RECORDS: _make_topic_rows(
            random, [_record(random) for _ in range(400)]
        ),
        inputs.CHAT_LINES: [
            (n, 1 + n // 60, _random_chat_line(random)) for n in range(240)
        ]
        + [(240, 9, "no event")],
        inputs.PRODUCT_FILES: [
            (n, f"shop/{n % 7}", _time(random), _random_product_json(random))
            for n in range(150)
        ],
        inputs.BAN_COMMANDS: [
            (n, _time(random), _random_names(random), _random_names(random))
            for n in range(40)
        ],
        inputs.SEARCH_REQUESTS: _shuffle_with_duplicates(
            random, [(n, _time(random), random.choice(TERMS)) for n in range(120)]
        ),
        inputs.USER_CHANGES: [_random_change_event(random, n) for n in range(250)],
        inputs.METRIC_SAMPLES: _shuffle_with_duplicates(
            random, [row for _ in range(90) for row in _random_metric_series(random)]
        ),
        inputs.BEAN_READINGS: [
            (n, "host", at(n), *_random_bean_reading(random)) for n in range(250)
        ],
        inputs.EXPORTER_RULES: random.sample(RULES, len(RULES)),
    }
    tables[inputs.CHAT_ARRIVALS] = _random_topic_records(random, tables)
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), table.path_in(str(folder)))


def _random_topic_records(
    random: Random, tables: dict[inputs.Input, list[tuple]]
) -> list[tuple]:
    records = [
        (name, *record)
        for name, topic in zip(LOGGED_TOPICS, TOPICS)
        for record in tables[topic]
    ]
    return [
        (i, _time(random), *record)
        for i, record in enumerate(random.sample(records, len(records)))
    ]


def _pick_one_from_each(random: Random, *choices: list) -> tuple:
    return tuple(random.choice(values) for values in choices)


def _time(random: Random):
    return at(hours=19 * random.randrange(16))


def _shuffle_with_duplicates(random: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + random.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 3)
    return random.sample(rows, len(rows))


def _make_topic_rows(random: Random, records: list[tuple]) -> list[tuple]:
    return _shuffle_with_duplicates(
        random,
        [
            (n // 3 * 2, n % 3, _time(random), *record)
            for n, record in enumerate(records)
        ],
    )


def _maybe_edge_case(random: Random, default: object, edge_cases: list) -> object:
    return default if random.random() < 0.8 else random.choice(edge_cases)


def _random_message(random: Random) -> str | None:
    text = _maybe_edge_case(
        random, "".join(random.choices(TEXT_PIECES, k=8)), [None, "", "bad bad,bad"]
    )
    malformed = [
        '{"message": 1}',
        '{"fromUser": true}',
        "{}",
        '{"Message": [], "x": {"message": "bad"}}',
    ]
    return _maybe_edge_case(
        random, message(random.choice(USERS), text), NON_OBJECT_PAYLOADS + malformed
    )


def _random_block_list(random: Random) -> str | None:
    names = random.choices(USERS[:-1], k=random.randrange(6))
    return _maybe_edge_case(
        random,
        json.dumps(names),
        [*NON_OBJECT_PAYLOADS, '["ann", null]', '[["ann"]]', "[1]", "{}"],
    )


def _random_chat_line(random: Random) -> str | None:
    users = USERS + [f"user-{n}" for n in range(8, 12)]
    half_hour_ms = 1_772_409_600_000 + random.randrange(5) * 1_800_000
    timestamp_ms = _maybe_edge_case(
        random, half_hour_ms, [None, -1, 2**63 - 1, 2**63, -(10**15)]
    )
    malformed = ['{"timestamp": 1.5}', '{"timestamp": "1"}', '{"user_id": 1}', "{}"]
    return _maybe_edge_case(
        random,
        make_chat_line(*_pick_one_from_each(random, users, users), timestamp_ms),
        NON_OBJECT_PAYLOADS + malformed,
    )


def _random_product_json(random: Random) -> str | None:
    fields = {
        "product_id": random.choice("ppppqrstu"),
        "description": random.choice(["two\r\n  lines \u2028", None]),
        "price": {
            "amount": random.choice([1, 2.005, -2.005, 1e17, None]),
            "currency": "EUR",
        },
        "stock": random.choice([{"available": 3, "reserved": None, "note": []}, None]),
        "tags": random.choice([["a", None], [], None]),
        "images": random.choice([[{"url": "u", "alt": None}], None]),
        "specifications": random.choice([{"a": "1", "b": None}, {}, None]),
    }
    invalid_overrides = [
        {"extra": None},
        {"product_id": None},
        {"sku": 1},
        {"stock": {"available": 2**31}},
        {"tags": [1]},
    ]
    name = _maybe_edge_case(
        random, random.choice(NAMES), [f"Rare {n}" for n in range(9)]
    )
    category = random.choice(
        CATEGORIES if name.startswith("Rare") else CATEGORIES[len(name) % 3 :: 6]
    )
    return _maybe_edge_case(
        random,
        product(
            name, category, **fields | _maybe_edge_case(random, {}, invalid_overrides)
        ),
        NON_OBJECT_PAYLOADS,
    )


def _random_names(random: Random) -> list[str | None] | None:
    return _maybe_edge_case(
        random, random.choices([*NAMES, None], k=random.randrange(4)), [None]
    )


def _random_metric_bundle(random: Random) -> str:
    def random_entry() -> dict | None:
        names = ["load", "load", "Load", "free ", "\xa0", "", " \t", "\u2003", None]
        name, metric_type, value = _pick_one_from_each(
            random, names, ["gauge", None], [12, 0.0078125, 3.2e-8, 1.5e17, -2.5, None]
        )
        entry = {
            "Name": name,
            "Type": metric_type,
            "Value": value,
            "Description": "50%\n",
        }
        return _maybe_edge_case(random, entry, [None, {"name": 1}])

    malformed = [
        '{"a": {"Name": "x", "Value": "1"}}',
        '{"a": {"Name": "x"}, "b": 1}',
        "null",
        "[]",
        "{",
    ]
    return _maybe_edge_case(
        random,
        json.dumps({key: random_entry() for key in random.sample("zyxabc", 4)}),
        malformed,
    )


def _record(random: Random) -> tuple:
    user = {"name": random.choice(USERS), "datetime": "2026-03-02T03:20:28.576827300"}
    candidates = [
        (
            "user-record",
            1,
            json.dumps(
                user | _maybe_edge_case(random, {}, [{"age": None}, {"datetime": 1}])
            ),
        ),
        *[("public-product", 2, _random_product_json(random) or "")] * 2,
        ("banned-product", 3, random.choice(["true", "true", "false", '"true"'])),
        ("client-request", 4, json.dumps(random.choice(TERMS))),
        (
            "recommendation",
            5,
            json.dumps([random.choice(NAMES), *(_random_names(random) or [])]),
        ),
        ("metrics", None, _random_metric_bundle(random)),
        (random.choice(["Metrics", "", "a/b=c"]), 4, '"stray"'),
    ]
    topic, schema_id, text = random.choice(candidates)
    payload = make_tagged_payload(schema_id, text) if schema_id else text.encode()
    corrupt_payloads = [None, b"", payload[:3], payload[:-1], payload[:-2] + b'\xff"']
    corrupt_payloads += [b"\x01" + payload[1:], make_tagged_payload(2**31 + 1, text)]
    return (
        topic,
        random.choice([None, b"", b"\xff", b"Lamp", "Чайник".encode()]),
        _maybe_edge_case(random, payload, corrupt_payloads),
    )


def _random_change_event(random: Random, change_id: int) -> tuple:
    op = random.choice(["r", "c", "u", "u", "d", None, "U"])
    lsn = _maybe_edge_case(
        random,
        random.randrange(8, 11) if op == "r" else random.randrange(30),
        [None, 10],
    )
    user_id = random.choice([0] * 12 + list(range(30)))
    after = _maybe_edge_case(
        random,
        (user_id, *_pick_one_from_each(random, ["a", "", None], ['"q"\n', None])),
        [None],
    )
    changed_at, before = _pick_one_from_each(
        random, [at(), None], [(user_id, None, None), None]
    )
    return change_id, user_id, op, lsn, 1, changed_at, before, after


def _random_metric_series(random: Random) -> list[tuple]:
    metric = random.choice(METRICS)
    labels = [(name, random.choice(values)) for name, values in LABEL_VALUES.items()]
    seconds, rows = random.randrange(100) * 15, []
    while seconds < 2700:
        typical_value = float(random.choice([0, 1, 1, 1, 40, 2.5]))
        value = _maybe_edge_case(
            random, typical_value, [None, math.nan, math.inf, -math.inf, -3.0]
        )
        rows.append((metric, random.sample(labels, len(labels)), at(seconds), value))
        seconds += random.choice([0, 0.001, 15, 15, 15, 29.999, 60, 60, 300, 500])
    return rows


def _random_bean_reading(random: Random) -> tuple:
    attributes = ["Count", "Peak1ThreadCPUCount", "Value", "ÉtatCount", None]
    names = OBJECT_NAMES + MALFORMED_OBJECT_NAMES
    return _pick_one_from_each(
        random,
        names,
        attributes,
        [2.0, 0.0, math.nan, None],
        [None, None, None, "v1,=", ""],
    )
