from pyspark.sql import functions as F
from chattermill.functions.text import normalized_terms, split_words, utf16_length
from chattermill.functions.times import floor_to, minute_name, parse_created_at
from tests.builders import MIDNIGHT_MS, epoch_ms_at, make_df


def apply_to_cases(spark, column_fn, input_type: str, cases: dict) -> dict:
    input_df = make_df(spark, f"value {input_type}", [(case,) for case in cases])
    return dict(input_df.select("value", column_fn(F.col("value"))).collect())


def test_split_words_splits_on_single_spaces(spark):
    cases = {
        "a b": ["a", "b"],
        " a  b  ": ["", "a", "", "b"],
        "": [""],
        "   ": [],
        "a\tb\nc D, ": ["a\tb\nc", "D,"],
        "a b 　": ["a b", "　"],
        "a \n": ["a", "\n"],
        None: None,
    }
    assert apply_to_cases(spark, split_words, "string", cases) == cases


def test_normalized_terms_tokenizes_text_and_skips_mentions_and_urls(spark):
    cases = {
        "Hello, WORLD! it's #Tag_2025": ["hello", "world", "tag", "2025"],
        "@name HTTPS://x.example/path kept\u0085@gone": ["kept"],
        "mail@host (http://link)": ["mail", "host", "http", "link"],
        "ée 日本語 𝒜𝒜 İS": ["ée", "日本語", "i̇s"],
    }
    assert apply_to_cases(spark, normalized_terms, "string", cases) == cases


def test_utf16_length_counts_astral_characters_twice(spark):
    cases = {"": 0, "abc": 3, "é日": 2, "a😂": 3}
    assert apply_to_cases(spark, utf16_length, "string", cases) == cases


def test_floor_to_rounds_negative_timestamps_down(spark):
    cases = {0: 0, 9: 0, 10: 10, -1: -10, -10: -10}
    assert (
        apply_to_cases(spark, lambda value: floor_to(value, 10), "bigint", cases)
        == cases
    )


def test_minute_bucket_names_use_utc(spark):
    cases = {
        0: "1970-01-01-00-00",
        -1: "1969-12-31-23-59",
        epoch_ms_at(359.999): "2025-04-01-00-05",
        None: None,
        2**62: None,
    }
    cases[epoch_ms_at(25 * 146_097 * 86_400)] = "12025-04-01-00-00"
    assert apply_to_cases(spark, minute_name, "bigint", cases) == cases


def test_parse_created_at_returns_null_for_invalid_input(spark):
    cases = {
        "Tue Apr 01 00:00:00 +0000 2025": MIDNIGHT_MS,
        "Mon Mar 31 18:30:00 -0530 2025": MIDNIGHT_MS,
        "Tue Apr 31 00:00:00 +0000 2025": None,
        "Tue Apr 01 00:00:00 +9900 2025": None,
        "Tue Apr 01 00:00:00 +0000 2025 x": None,
        "yesterday": None,
    }
    assert apply_to_cases(spark, parse_created_at, "string", cases) == cases
