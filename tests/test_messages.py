"""Tests for parsing messages and feed lines. The invalid payloads are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from chattermill.operators.feed import classify_lines, get_deleted_ids
from chattermill.operators.messages import (
    to_statuses,
    filter_countable,
    decode_messages,
    parse_messages,
    with_status_id,
)
from chattermill.sinks.archive import to_single_line_json
from tests.builders import feed_lines, message, make_records, make_statuses
from tests.comparing import collect_sorted_rows


def read(spark, column: str, template: str, cases: dict, parse=parse_messages) -> dict:
    """Substitute each case for ``?`` in ``template`` and map it to the parsed value of ``column``."""
    parsed_df = parse(
        make_records(spark, [case and template.replace("?", case) for case in cases])
    )
    return {
        case: value
        for case, (_, value) in zip(
            cases, collect_sorted_rows(parsed_df, "record_id", column), strict=True
        )
    }


def test_rejection_reason_is_first_failed_check(spark):
    cases = {
        None: "malformed",
        "": "malformed",
        " \n": "malformed",
        "try again": "malformed",
        '{"text":"x","timestamp_ms":1': "malformed",
        '{"text":"x","timestamp_ms":1,}': "malformed",
        '{"text":"x","timestamp_ms":1,"other":[1,}': "malformed",
        '{"text":"x","timestamp_ms":1,"other":"\\q"}': "malformed",
        '{"text":"x","timestamp_ms":NaN}': "malformed",
        "{'text':'x','timestamp_ms':1}": "malformed",
        '[{"text":"x","timestamp_ms":1}]': "not_object",
        "null": "not_object",
        '"text" and more': "not_object",
        "2025-04-01 error": "not_object",
        "{}": "no_timestamp",
        '{"text":"x","delete":{"timestamp_ms":1}}': "no_timestamp",
        '{"Text":"x","timestamp_ms":1}': "no_text",
        '{"text":"x","timestamp_ms":4000000000000001}': "time_out_of_range",
        '{"text":"x","timestamp_ms":-4000000000000000}': None,
        '{"text":null,"timestamp_ms":null}': None,
        ' {"text":"x",\n"timestamp_ms":1} junk': None,
        '{"text":"x","timestamp_ms":1,"_misfit_text":"[]"}': None,
    }
    assert read(spark, "reason", "?", cases) == cases


def test_fuzzed_payload_validation_matches_python_json_parser(spark):
    def reject_constant(constant: str):
        raise ValueError(constant)

    def get_expected_reason(payload: str) -> str | None:
        try:
            value, _ = json.JSONDecoder(parse_constant=reject_constant).raw_decode(
                payload.lstrip(" \t\r\n")
            )
        except ValueError:
            return "malformed"
        if not isinstance(value, dict):
            return "not_object"
        return (
            "no_timestamp"
            if "timestamp_ms" not in value
            else None if "text" in value else "no_text"
        )

    def mutate(text: str) -> str:
        position = rng.randrange(len(text))
        return (
            text[:position]
            + rng.choice(["", *'{}[]",:\\ \t\n\f/-+.0e1né'])
            + text[position + rng.randrange(3) :]
        )

    rng = random.Random(4)
    valid_payload = message(
        12, 'a "b" é', other=[-1.5e3, 0, True, None, {"deep": ["x"]}]
    )
    payloads = [
        mutate(rng.choice([valid_payload, mutate(valid_payload)])) for _ in range(5000)
    ]
    cases = {payload: get_expected_reason(payload) for payload in payloads}
    assert read(spark, "reason", "?", cases) == cases


def test_json_values_are_coerced_to_text(spark):
    cases = {
        '"a \\u00e9\\n\\ud83d\\ude02"': "a é\n😂",
        '""': "",
        '"[1]"': "[1]",
        "null": "null",
        "true": "true",
        "-12": "-12",
        "1.50": "1.5",
        "[1]": "",
        '{"a":1,"a":2}': "",
        '"first","text":"last"': "last",
    }
    assert read(spark, "text", '{"timestamp_ms":1,"text":?}', cases) == cases


def test_language_is_read_from_user_profile(spark):
    cases = {
        '{"lang":"en"}': "en",
        '{"lang":"EN "}': "EN ",
        '{"lang":null}': "null",
        '{"lang":5}': "5",
        '{"lang":["en"]}': "",
        '{"lang":"es","lang":"ja"}': "ja",
        '"joe","user":{"lang":"es"}': "es",
        '{"lang":"es"},"user":"joe"': None,
        '{"lang":"es"},"user":{}': None,
        '{"id":1}': None,
        "null": None,
        '"{\\"lang\\":\\"en\\"}"': None,
        '[{"lang":"en"}]': None,
    }
    assert (
        read(spark, "lang", '{"timestamp_ms":1,"text":"x","lang":"de","user":?}', cases)
        == cases
    )


def test_event_time_is_truncated_or_defaults_to_zero(spark):
    cases = {
        '"1743465600123"': 1743465600123,
        "1743465600123": 1743465600123,
        "1743465600123.99": 1743465600123,
        "1.7434656e12": 1743465600000,
        '"-12.7"': -12,
        '" 12 "': 12,
        '"9007199254740993"': 9007199254740993,
        '"soon"': 0,
        '"NaN"': 0,
        '"12d"': 0,
        "1e400": 0,
        "true": 0,
        "null": 0,
        "[5]": 0,
    }
    assert read(spark, "event_ms", '{"text":"x","timestamp_ms":?}', cases) == cases


def test_status_id_must_be_a_64_bit_integer(spark):
    cases = {
        str(2**63 - 1): 2**63 - 1,
        "-1": -1,
        str(2**63): None,
        '"7"': None,
        "7.0": None,
        '{"id":7}': None,
    }
    assert (
        read(
            spark,
            "status_id",
            '{"id":?}',
            cases,
            lambda df: with_status_id(df, "payload"),
        )
        == cases
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    entities = {
        "hashtags": [{"text": "a"}, {"text": 5}, "b"],
        "urls": "none",
        "user_mentions": [],
    }
    user = {"id": "7", "screen_name": "joe", "verified": 1, "followers_count": 3}
    payload = message(
        1,
        404,
        user=user,
        entities=entities,
        created_at="Tue Apr 01 01:00:00 +0100 2025",
    )
    decoded = decode_messages(make_records(spark, [payload])).first()
    author = decoded.message.user
    decoded_entities = decoded.message.entities
    assert (decoded.reason, decoded.message.text, decoded.created_ms) == (
        None,
        None,
        1743465600000,
    )
    assert (author.id, author.screen_name, author.verified, author.followers_count) == (
        None,
        "joe",
        None,
        3,
    )
    assert (
        decoded_entities.hashtags,
        decoded_entities.urls,
        decoded_entities.user_mentions,
    ) == ([("a",), (None,), None], None, [])


def test_records_are_converted_to_statuses_table_rows(spark):
    entities = {"hashtags": [{"text": "Tag"}], "urls": [], "user_mentions": [{"id": 8}]}
    payloads = [
        message(5, id=1, user={"id": 7, "lang": "en"}, entities=entities),
        message(5),
        '{"id":2}',
    ]
    row = {
        "status_id": 1,
        "user_id": 7,
        "timestamp_ms": 5,
        "text": "hello",
        "author": {"lang": "en"},
    }
    expected_df = make_statuses(
        spark, [{**row, "entities": {**entities, "hashtags": ["Tag"]}}]
    )
    actual_df = to_statuses(make_records(spark, payloads))
    assert (actual_df.dtypes, actual_df.collect()) == (
        expected_df.dtypes,
        expected_df.collect(),
    )


@pytest.mark.parametrize("ending", ["", " #end", "}", '{"second":1}'])
def test_archive_line_parses_to_original_object(spark, ending):
    original = {
        "id": 2**62 + 1,
        "text": 'a\n"b" 😂',
        "geo": None,
        "place": {"box": [1.5, -2]},
    }
    payload = f" {json.dumps(original, indent=2, ensure_ascii=False)}{ending}"
    (line,) = (
        make_records(spark, [payload]).select(to_single_line_json("payload")).first()
    )
    assert "\n" not in line and json.loads(line) == original


def test_archive_line_preserves_numbers_and_strings_verbatim(spark):
    original = r'{"a":12345678901234567.5,"b":1e400,"c":1743465599999.99999,"d":{"\\":"}\"{\u00e9é"},'
    original += '"e":"' + "\\n" * 99_999 + '"}'
    payloads = [
        original,
        f'\n\t{original}, "x": "}}',
        original.replace(",", ",\r\n") + "{",
    ]
    lines_df = make_records(spark, payloads).select(
        "record_id", to_single_line_json("payload")
    )
    assert collect_sorted_rows(lines_df) == [
        (0, original),
        (1, original),
        (2, original.replace(",", ",  ")),
    ]


def test_feed_lines_are_classified_by_kind(spark):
    cases = {
        "": "blank",
        " \t": "blank",
        '{"text":': "malformed",
        "420": "not_object",
        '{"text":null,"delete":{}}': "status",
        '{"delete":null,"limit":1}': "delete",
        '{"limit":{"track":3}} x': "limit",
        '{"warning":{"text":"slow"}}': "other",
    }
    kinds = collect_sorted_rows(
        classify_lines(feed_lines(spark, list(cases))), "line", "kind"
    )
    assert dict(kinds) == cases


def test_only_integer_ids_are_extracted_from_delete_notices(spark):
    lines = [
        f'{{"delete":{{"status":{{"id":{value}}}}}}}'
        for value in (1, 1, '"2"', 3.0, '4,"id":5')
    ]
    lines += [
        '{"\\u0064elete":{"status":{"id":6}}}',
        '{"delete":{"status":{"id":7}}',
        '{"text":"delete","id":8}',
    ]
    assert collect_sorted_rows(get_deleted_ids(feed_lines(spark, lines))) == [
        (1,),
        (5,),
        (6,),
    ]


def test_filters_do_not_reparse_json(spark):
    english_df = filter_countable(
        parse_messages(make_records(spark, [message(1)]))
    ).filter(F.col("lang") == "en")
    assert (
        english_df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")
        == 1
    )
