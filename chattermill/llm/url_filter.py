"""Classify URLs using allow and block rules stored in sorted digest arrays.

Spark compiles the rules into shards that every executor memory-maps, so hundreds of millions of rules use no heap
and the URLs are never shuffled. The index has two key types: a host maps to the path lengths of its rules, and a
host plus path maps to a verdict. A lookup first probes the URL's domain suffixes, then only the path prefixes that
could match a rule.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermill.llm.kernels import digest_array
from chattermill.llm.shard_files import ShardFiles
from chattermill.llm.tasks import make_arrow_udf, ship_package
from chattermill.storage.scratch import workspace

_RULE_MATCH_TYPE = pa.struct([("rule", pa.binary()), ("verdict", pa.binary())])


@dataclass(frozen=True)
class RuleIndex:
    """An index of compiled rules, sharded by key digest modulo ``shards``."""

    arrays: ShardFiles
    shards: int
    longest_host: int


def compile_rules(
    rules: DataFrame, keys_per_shard: int = 1 << 20, max_copied_bytes: int = 8 << 30
) -> RuleIndex:
    """Compile rules with ``host``, ``path`` and ``verdict`` (``allow`` or ``block``) into the shared directory.

    A null path is treated as empty. Rules with no host or an unknown verdict are ignored, and ``block`` wins when
    verdicts conflict. An index of up to ``max_copied_bytes`` is copied to each executor's disk. A larger one is
    memory-mapped in place, which requires the shared directory to be mounted.
    """
    spark = rules.sparkSession
    ship_package(spark)
    deduped = (
        rules.select(
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
            "verdict",
        )
        .filter("NOT contains(host, '/') AND verdict IN ('allow', 'block')")
        .groupBy("host", "path")
        .agg(F.expr("if(bool_or(verdict = 'block'), 'block', 'allow') AS verdict"))
    )
    host_rows = deduped.groupBy("host").agg(
        F.expr("array_join(collect_set(string(octet_length(path))), ' ') AS value")
    )
    rule_rows = deduped.selectExpr(
        "host", "verdict AS value", "concat(host, '/', path) AS key"
    )
    with workspace(spark) as scratch:
        entries, metrics = scratch.store_measured(
            rule_rows.unionByName(host_rows.withColumn("key", F.col("host"))),
            keys=F.count("*"),
            longest_host=F.max(F.octet_length("host")),
        )
        if not metrics["keys"]:
            return RuleIndex(ShardFiles(), 1, 0)
        shards = math.ceil(metrics["keys"] / keys_per_shard)
        shard_udf = make_arrow_udf(spark, _assign_shards, "bigint", shards=shards)
        encoded = entries.select(
            F.col("key").cast("binary"), F.col("value").cast("binary")
        )
        packed = (
            encoded.withColumn("shard", shard_udf("key"))
            .groupBy("shard")
            .applyInArrow(_build_shard, "content binary")
        )
        return RuleIndex(
            ShardFiles.write(packed, max_copied_bytes), shards, metrics["longest_host"]
        )


def classify_urls(
    pages: DataFrame, index: RuleIndex, url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and its ``verdict``, replacing any columns with those names.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path follows
    it up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule wins, with ties broken by host length.
    Unmatched URLs get the ``default`` verdict. Each row is classified independently.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    match_udf = make_arrow_udf(
        pages.sparkSession,
        _match_rules,
        "struct<rule: binary, verdict: binary>",
        index=index,
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    matched = parsed.withColumn(
        "rule", match_udf(F.col("host").cast("binary"), F.col("path").cast("binary"))
    )
    verdict = F.coalesce(F.col("rule.verdict").cast("string"), F.lit(default))
    return matched.withColumns(
        {"rule": F.col("rule.rule").cast("string"), "verdict": verdict}
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _assign_shards(keys: pa.Array, shards: int) -> pa.Array:
    return pa.array(digest_array.hash_keys(keys.to_pylist()) % shards, pa.int64())


def _build_shard(entries: pa.Table) -> pa.Table:
    keys = entries["key"].to_pylist()
    values = entries["value"].to_pylist()
    content = digest_array.serialize_shard(
        entries["shard"][0].as_py(), digest_array.hash_keys(keys), keys, values
    )
    return pa.table({"content": [content]})


def _match_rules(hosts: pa.Array, paths: pa.Array, index: RuleIndex) -> pa.Array:
    def lookup_keys(keys: Sequence[bytes]) -> Iterator[tuple[int, bytes]]:
        digests = digest_array.hash_keys(keys)
        for path, positions in index.arrays.visits(digests % index.shards):
            order = positions[np.argsort(digests[positions])].tolist()
            for hit, value in digest_array.DigestArray(path).find(
                digests[order], [keys[i] for i in order]
            ):
                yield order[hit], value

    domains = [
        (row, domain)
        for row, host in enumerate(hosts.to_pylist())
        for domain in _iter_domain_suffixes(host, index.longest_host)
    ]
    url_paths, candidates = paths.to_pylist(), []
    for hit, lengths in lookup_keys([domain for _, domain in domains]):
        row, domain = domains[hit]
        path = url_paths[row]
        candidates += [
            (row, domain, path[:length])
            for length in map(int, lengths.split())
            if length <= len(path)
        ]

    matches = []
    for hit, verdict in lookup_keys(
        [domain + b"/" + prefix for _, domain, prefix in candidates]
    ):
        row, domain, prefix = candidates[hit]
        matches.append(
            (
                len((domain + prefix).decode(errors="replace")),
                len(domain),
                row,
                domain + prefix,
                verdict,
            )
        )
    best_matches = {
        row: (rule, verdict) for _, _, row, rule, verdict in sorted(matches)
    }
    return pa.array(
        [best_matches.get(row, (None, None)) for row in range(len(hosts))],
        _RULE_MATCH_TYPE,
    )


def _iter_domain_suffixes(host: bytes, max_length: int) -> Iterator[bytes]:
    """Yield the host and its parent domains, skipping those too long to match any rule."""
    if len(host) <= max_length:
        yield host
    dot = host.find(b".", max(len(host) - max_length - 1, 0))
    while dot >= 0:
        yield host[dot + 1 :]
        dot = host.find(b".", dot + 1)
