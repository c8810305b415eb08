"""A small edge-case dataset for every stored table: malformed records, ties, duplicates, hot keys and boundary timestamps.

All data, including the corrupted text, is synthetic.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from chattermill.sources.tables import SCHEMAS
from tests.builders import MIDNIGHT_MS, make_arrow_table, epoch_ms_at, to_datetime

WORDS = [
    "",
    "",
    "a",
    "A",
    "b,",
    "(c)",
    "),",
    "x,1",
    "null",
    "é",
    "日本語",
    "ｚ",
    "😂",
    "l\nm",
    "t\tu",
]
WORDS += [
    "n\u00a0b",
    '"q\\',
    "@name",
    "http://x.example/abc",
    "HTTPS://y",
    "#Tag",
    "İst",
    "word-pair",
    "123",
    "\u0001",
]
LANGUAGES = ["en"] * 8 + [
    "es",
    "es",
    "ja",
    "EN",
    "en ",
    "en-gb",
    "",
    "null",
    "*",
    'q"\\\n\u001f😂',
]
TIMESTAMPS = [
    "null",
    '"soon"',
    "true",
    "[1]",
    '"0"',
    "-1",
    '"-25000"',
    "9999.9",
    '"1.5e4"',
]
TIMESTAMPS += [-(2**63), 2**63 - 1, 10**6 * MIDNIGHT_MS]
JSON_VALUES = ["null", "7", "false", "[]", '["en"]', '{"lang":"en"}']
EDGE_CASE_USERS = [
    "null",
    '"joe"',
    '""',
    '[{"lang":"en"}]',
    "{}",
    '{"lang":"es","lang":"en"}',
    '{"l\\u0061ng":"\\u0065n"}',
]
INVALID_PAYLOADS = [
    "",
    " \t",
    "try later",
    "404 gone",
    "12abc",
    "nullify",
    '"text"',
    "[]",
    "{}",
    "{'text':1}",
    '{"Text":1}',
]


def write_tables(output_dir: Path, rows_by_table: dict[str, list]) -> str:
    """Write every table as Parquet; tables missing from `rows_by_table` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
            row_group_size=100,
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int) -> dict[str, list]:
    """Return shuffled edge-case rows, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "topic_records": _generate_topic_records(rng),
        "feed_lines": _generate_feed_lines(rng),
        "statuses": _generate_statuses(rng),
        "archive_lines": _generate_archive_lines(rng),
        "stats_docs": _generate_documents(rng),
        "top_word_records": _generate_top_lists(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _random_timestamp_ms(rng: random.Random) -> int:
    """Return a timestamp around midnight, usually on or next to a window boundary and skewed toward one value."""
    return (
        epoch_ms_at(-70)
        if rng.random() < 0.3
        else epoch_ms_at(10 * rng.randint(-70, 40)) + rng.choice([-1, 0, 0, 1, 4321])
    )


def _random_text(rng: random.Random) -> str:
    return " ".join(rng.choices(WORDS, k=rng.choice([1, 2, 3, 8, 20])))


def _maybe_edge_case(rng: random.Random, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < 0.1 else default


def _random_payload(rng: random.Random, event_ms: int) -> str:
    lang = _maybe_edge_case(rng, JSON_VALUES, json.dumps(rng.choice(LANGUAGES)))
    profile_fields = f'"followers_count":{rng.choice([1.5, 0, 7, 30, *JSON_VALUES])},"time_zone":{_maybe_edge_case(rng, JSON_VALUES, lang)}'
    user = f'{{"id":{_maybe_edge_case(rng, JSON_VALUES, rng.randrange(9))},"screen_name":"joe",{profile_fields},"lang":{lang}}}'
    retweeted_id = _maybe_edge_case(rng, ["null", '"1"', 1, 2**62 + 1], 2**62)
    entities = '{"hashtags":[{"text":"a"},{"text":1},7,null],"user_mentions":[{"id":9007199254740993},{"id":"2"}]}'
    created_at = to_datetime(event_ms + 3_600_000).strftime(
        '"%a %b %d %H:%M:%S +0100 %Y"'
    )
    fields = [
        ("text", '"overwritten"'),
        (
            "created_at",
            _maybe_edge_case(
                rng, ['"Tue Feb 30 00:05:30 +0000 2025"', "7"], created_at
            ),
        ),
        (
            "id",
            _maybe_edge_case(
                rng, ['"17"', "1.0", 2**63, "null"], 2**62 + rng.randrange(150)
            ),
        ),
        (
            "text",
            _maybe_edge_case(
                rng,
                JSON_VALUES,
                json.dumps(_random_text(rng), ensure_ascii=rng.random() < 0.5),
            ),
        ),
        ("user", _maybe_edge_case(rng, EDGE_CASE_USERS, user)),
        (
            "retweeted_status",
            f'{{"id":{retweeted_id},"text":"inner","user":{{"lang":"en"}},"timestamp_ms":"1"}}',
        ),
        (
            "entities",
            _maybe_edge_case(
                rng,
                ['{"hashtags":[],"user_mentions":{"id":1}}', *JSON_VALUES],
                entities,
            ),
        ),
        ("lang", '"en"'),
        (
            "timestamp_ms",
            _maybe_edge_case(
                rng, [*TIMESTAMPS, event_ms, f"{event_ms}.75"], f'"{event_ms}"'
            ),
        ),
    ]
    separator = _maybe_edge_case(rng, [",\n  ", ",\r\n"], ",")
    payload = (
        "{"
        + separator.join(
            f'"{key}":{value}' for key, value in fields if rng.random() < 0.93
        )
        + "}"
    )
    mutations = [
        f" {payload} ",
        f"{payload} #end",
        payload + payload,
        f"{payload}}}",
        f"[{payload}]",
        payload[:-1],
        payload[:40],
    ]
    return _maybe_edge_case(
        rng, INVALID_PAYLOADS, _maybe_edge_case(rng, mutations, payload)
    )


def _generate_topic_records(rng: random.Random) -> list[tuple]:
    rows, offsets = [], {0: 16_300, 1: -5, 7: 2**40}
    for record_id in range(600):
        arrival_ms = _random_timestamp_ms(rng)
        partition = rng.choice([0, 0, 0, 1, 7])
        offsets[partition] += _maybe_edge_case(rng, [2, 50, 40_000], 1)
        payload = _random_payload(
            rng,
            arrival_ms
            - 1000 * rng.choice([0, 0, 0, -10, 10, 60, 70, 90, 130, 610, 900]),
        )
        payload = _maybe_edge_case(
            rng, [None, *(row[-1] for row in rows[-4:])], payload
        )
        rows.append(
            (
                record_id,
                partition,
                offsets[partition],
                to_datetime(arrival_ms + rng.choice([0, 0, 0.5])),
                payload,
            )
        )
    return [
        *rows,
        (
            600,
            9,
            3,
            to_datetime(epoch_ms_at(-200)),
            '{"text":"alone","timestamp_ms":1}',
        ),
    ]


def _generate_feed_lines(rng: random.Random) -> list[tuple]:
    notices = [
        f'{{"delete":{{"status":{{"id":{2**62 + n % 20}}}}}}}' for n in range(30)
    ]
    notices += [f'{{"d\\u0065lete":{{"status":{{"id":{2**62 + 21}}}}}}}']
    notices += [f'{{"delete":{{"status":{{"id":"{2**62 + 22}"}}}}}}']
    notices += [
        f'{{"limit":{{"track":{total}}}}}'
        for total in (0, 5, 5, 9, 40, 41, 90, '"7"', "null")
    ]
    notices += [
        '{"delete":null}',
        '{"limit":{"track":3}}',
        '{"warning":{"text":"slow"}}',
    ]
    timestamps = [_random_timestamp_ms(rng) for _ in range(400)]
    lines = notices + [
        _random_payload(rng, timestamp_ms)
        for timestamp_ms in timestamps[len(notices) :]
    ]
    return [
        (n, to_datetime(timestamp_ms), line)
        for n, (timestamp_ms, line) in enumerate(zip(timestamps, lines))
    ]


def _generate_statuses(rng: random.Random) -> list[dict]:
    def maybe_null(value):
        return _maybe_edge_case(rng, [None], value)

    tags = ["Tag", "tag", "TAG", "İst", "ｚ", "😂", "", *(f"t{n}" for n in range(150))]
    rows = [
        {
            "status_id": status_id,
            "user_id": maybe_null(rng.choice([1, 1, 1, 5, -10, rng.randrange(40)])),
            "timestamp_ms": _maybe_edge_case(
                rng,
                [
                    0,
                    -1,
                    -300_001,
                    epoch_ms_at(700),
                    epoch_ms_at(1000),
                    epoch_ms_at(1299.999),
                ],
                _random_timestamp_ms(rng),
            ),
            "text": maybe_null(_random_text(rng)),
            "lang": maybe_null(rng.choice(["en", "es", "und", "(none)"])),
            "in_reply_to_status_id": (
                status_id - 1
                if status_id < 150
                else rng.choice([None, 3, status_id, rng.randrange(600)])
            ),
            "author": maybe_null(
                {
                    "lang": maybe_null(rng.choice(LANGUAGES)),
                    "followers_count": maybe_null(status_id),
                }
            ),
            "entities": maybe_null(
                {
                    "hashtags": maybe_null(
                        [
                            maybe_null(tag)
                            for tag in rng.choices(tags, k=rng.choice([0, 1, 2, 3, 5]))
                        ]
                    ),
                    "urls": maybe_null(
                        [
                            maybe_null(f"http://{rng.choice('aAbc')}.example")
                            for _ in range(rng.randrange(3))
                        ]
                    ),
                    "user_mentions": maybe_null(
                        [
                            maybe_null({"id": maybe_null(rng.randrange(60))})
                            for _ in range(rng.randrange(4))
                        ]
                    ),
                }
            ),
        }
        for status_id in range(500)
    ]
    return rows + rng.sample(rows, 30) + [rows[200]] * 250


def _generate_archive_lines(rng: random.Random) -> list[tuple]:
    buckets = [
        f"2025-03-31-{minute}"
        for minute in ("18-59", "19-00", "19-00", "19-30", "19-59", "20-00")
    ]
    lines = [
        _random_payload(rng, MIDNIGHT_MS - 5 * 3_600_000 + rng.randint(-60_000, 60_000))
        for _ in range(150)
    ]
    lines += rng.sample(lines, 20) + [lines[0]] * 80
    return [
        (n, rng.choice(buckets), f"part-{rng.randrange(3)}", line)
        for n, line in enumerate(lines)
    ]


def _generate_documents(rng: random.Random) -> list[tuple]:
    window_starts = [
        epoch_ms_at(10 * step) for step in range(-60, 60) if rng.random() < 0.9
    ] + [epoch_ms_at(12.5), epoch_ms_at(90_000), -10_000, 0]
    return [
        (
            f"{rng.choice('aBｚ😂')}{n}",
            to_datetime(epoch_ms_at(rng.randrange(3))),
            epoch_ms_at(0) if rng.random() < 0.3 else rng.choice(window_starts),
            rng.choice(LANGUAGES),
            _maybe_edge_case(rng, [0, 10, 25, 100], rng.randint(1, 8)),
        )
        for n in range(1200)
    ]


def _generate_top_lists(rng: random.Random) -> list[tuple]:
    rows = []
    for record_id in range(150):
        label = to_datetime(
            epoch_ms_at(10 * rng.randint(-30, 30) + _maybe_edge_case(rng, [5], 0))
        ).strftime("%a %b %d %H:%M:%S UTC %Y")
        entries = ", ".join(
            f"({word},{rng.randrange(99)})"
            for word in rng.choices(WORDS[:15], k=rng.randint(1, 10))
        )
        payload = f"{label} - ({label},[{entries}])"
        malformed = [
            None,
            "",
            payload[:-1],
            payload + "\n",
            payload.replace("2025", "2026", 1),
            f"{label} - ({label},[])",
        ]
        malformed += [
            f"{label} - ({label},[({entry})])" for entry in ("a b,1", "a,-1", "a,", "7")
        ]
        rows.append(
            (
                record_id,
                to_datetime(epoch_ms_at(rng.randrange(3))),
                malformed[record_id] if record_id < len(malformed) else payload,
            )
        )
    return rows
