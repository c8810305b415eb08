"""Scan documents for credentials using only DataFrame operations.

Each rule's regex is compiled to a trigram query and runs only on the candidate documents returned by the index.
A rule with no required trigrams runs on all documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermill.functions.columns import alias_columns
from chattermill.llm.trigram_index import TrigramIndex
from chattermill.llm.trigram_query import build_trigram_query


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret. ``pattern`` is a Java regex that must not match the empty string.

    Matches are leftmost and non-overlapping. Those whose capture ``group`` is shorter than ``min_chars`` are then
    dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The published formats of some widely used credentials.
VENDOR_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
)


def scan_secrets(
    index: TrigramIndex, rules: Sequence[Rule] = BASE_RULES + VENDOR_RULES
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for every indexed row, including duplicates.

    A span has the ``start`` and exclusive ``end`` of the full match, in code points, and its ``kind``. Spans are sorted
    by start, then by rule order. Spans from different rules may overlap. Null or empty text has no spans.
    """
    if not rules:
        raise ValueError("there must be at least one rule")
    flagged_docs = index.candidates(
        [build_trigram_query(rule.pattern) for rule in rules]
    )
    match_columns = {
        f"found_{i}": F.when(
            F.col("candidate")[i], F.regexp_extract_all("text", F.lit(rule.pattern), 0)
        )
        for i, rule in enumerate(rules)
    }
    spans = [_match_spans(rule, i, F.col(f"found_{i}")) for i, rule in enumerate(rules)]
    sorted_spans = F.transform(
        F.sort_array(F.concat(*spans)), lambda span: span.dropFields("rule")
    )
    return flagged_docs.withColumns(match_columns).select(
        "doc_id", sorted_spans.alias("spans")
    )


def _match_spans(rule: Rule, rule_index: int, matches: Column) -> Column:
    """Convert a rule's matches to spans. Gaps and matches alternate, so prefix sums of their lengths give offsets."""
    gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
    ends = _prefix_sums(
        F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
        F.size(matches),
    )

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(match),
            "rule": F.lit(rule_index),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        return F.struct(*alias_columns(fields))

    nullable_spans = F.zip_with(
        F.zip_with(matches, ends, build_span),
        (
            F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)
            if rule.group
            else matches
        ),
        lambda span, group: F.when(F.length(group) >= rule.min_chars, span),
    )
    return F.when(F.size(matches) > 0, F.array_compact(nullable_spans)).otherwise(
        F.array()
    )


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending one element at a time would take quadratic time."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            sums, lambda value, i: value + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.length(F.bin(count)) - 1), values, scan_step
    )
