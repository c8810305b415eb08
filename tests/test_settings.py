import re
from pathlib import Path

import pytest

from chattermill.settings import (
    Settings,
    SettingsError,
    load_settings,
    parse_properties,
)

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "conf" / "chattermill.properties"
MINIMAL_PROPERTIES = {"topic": "statuses", "work.dir": "/work"}


def test_parse_properties_handles_separators_comments_and_line_continuations():
    text = "# note\n! note\n\na: host:9092\n b = x=y \nc\nd: one,\\\n   two\n"
    assert parse_properties(text) == {
        "a": "host:9092",
        "b": "x=y",
        "c": "",
        "d": "one,two",
    }


@pytest.mark.parametrize(
    ("key", "value"),
    [
        ("topic", ""),
        ("words.top", "0"),
        ("words.top", "ten"),
        ("outputs", "archive,mail"),
        ("window.step.ms", "7000"),
    ],
)
def test_invalid_setting_error_includes_key(key, value):
    with pytest.raises(SettingsError, match=f"'{key}'"):
        Settings.from_properties({**MINIMAL_PROPERTIES, key: value})


def test_unknown_key_is_logged_and_excluded_from_connector_options(caplog):
    settings = Settings.from_properties(
        {**MINIMAL_PROPERTIES, "colour": "red", "kafka.client.id": "a", "es.port": "1"}
    )
    assert "colour" in caplog.text
    assert (settings.options_for("kafka."), settings.options_for("es.")) == (
        {"kafka.client.id": "a"},
        {"es.port": "1"},
    )


def test_work_dir_is_under_checkpoint_dir_by_default(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert load_settings(spark, str(EXAMPLE_CONFIG_PATH)).work_dir.startswith(
        checkpoint_dir
    )


def test_example_config_covers_every_setting(caplog):
    uncommented = re.sub(r"(?m)^#(?=\w)", "", EXAMPLE_CONFIG_PATH.read_text())
    settings = Settings.from_properties(parse_properties(uncommented))
    assert None not in vars(settings).values() and not caplog.text
