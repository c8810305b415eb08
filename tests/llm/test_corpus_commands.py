import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chattermill.llm.cli import main
from tests.llm.corpus import sort_rows, make_text


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name, **columns):
        pq.write_table(pa.table(columns), tmp_path / name)
        return tmp_path / name

    return write_table


def run(*args):
    return main([str(arg) for arg in args])


def read_output_rows(output_dir, *columns):
    return sort_rows(
        zip(*pq.read_table(output_dir, columns=list(columns)).to_pydict().values())
    )


def test_forwards_options_and_does_not_overwrite_output(table, tmp_path):
    docs_path = table("docs", doc_id=[1, 2], text=["menu\none", "menu\ntwo"])
    output_dir = tmp_path / "out"
    assert (
        run(
            "dedup-lines", docs_path, output_dir, "--min-chars", 4, "--min-documents", 2
        )
        == 0
    )
    assert run("dedup-lines", docs_path, output_dir) == 1
    assert read_output_rows(output_dir, "doc_id", "text") == [
        (1, "one"),
        (2, "menu\ntwo"),
    ]


def test_commands_can_be_chained(table, tmp_path):
    item, passage = make_text(1, 20), make_text(2, 60)
    texts = [
        f"a {make_text(3, 90)} a {passage}",
        f"b {make_text(4, 90)} b {passage}",
        make_text(5, 50),
        make_text(5, 50),
        item,
    ]
    docs_path = table("docs", doc_id=range(5), text=texts)
    benchmark_path = table("benchmark", item_id=[1], text=[item])
    assert (
        run(
            "filter-quality",
            docs_path,
            table("trusted", doc_id=range(5)),
            tmp_path / "good",
        )
        == 0
    )
    assert run("dedup-near", tmp_path / "good", tmp_path / "single") == 0
    assert (
        run("decontaminate", tmp_path / "single", benchmark_path, tmp_path / "clean")
        == 0
    )
    assert run("dedup-substrings", tmp_path / "clean", tmp_path / "cut") == 0
    expected = [
        (doc_id, texts[doc_id].removesuffix(f" {passage}")) for doc_id in range(3)
    ]
    assert read_output_rows(tmp_path / "cut", "doc_id", "text") == expected


def test_mix_output_is_partitioned_by_shard(table, tmp_path):
    docs_path = table(
        "docs",
        doc_id=[1, 2],
        text=[make_text(1, 40), make_text(2, 40)],
        source=["web", "books"],
    )
    assert (
        run(
            "mix",
            docs_path,
            table("weights", source=["web", "books"], weight=[1, 3]),
            tmp_path / "mix",
        )
        == 0
    )
    assert read_output_rows(tmp_path / "mix" / "shard=0", "doc_id", "n_words") == [
        (1, 20),
        (2, 20),
        (2, 40),
    ]


def test_search_treats_query_and_corpus_ids_as_independent(table, tmp_path):
    queries_path = table("queries", id=[1], vector=[[1, 2]])
    corpus_path = table("corpus", id=[1, 2], vector=[[3, 3], [1, 0]])
    assert run("search", queries_path, corpus_path, tmp_path / "found", "--k", 1) == 0
    assert read_output_rows(tmp_path / "found", "query_id", "id", "score") == [
        (1, 1, 9)
    ]


def test_scan_secrets_reads_saved_trigram_index(table, tmp_path):
    # This is a fake credential used only for testing.
    docs_path = table(
        "docs", doc_id=[1, 2], text=["nothing here", "key AKIA" + "X" * 16]
    )
    assert run("index-trigrams", docs_path, tmp_path / "index") == 0
    assert run("scan-secrets", tmp_path / "index", tmp_path / "found") == 0
    assert read_output_rows(tmp_path / "found", "doc_id", "spans") == [
        (2, [{"start": 4, "end": 24, "kind": "access"}])
    ]


def test_audit_detects_corruption_against_earlier_merkle_tree(table, tmp_path):
    pages_path = table(
        "pages",
        page_id=[1, 2],
        url=["http://example.org/", "http://example.net/"],
        html=["<p>", "<b>"],
    )
    rules_path = table("rules", host=["net"], path=["/"], verdict=["block"])
    archive_dir = tmp_path / "the archive 100%"
    assert run("filter-urls", pages_path, rules_path, tmp_path / "allowed") == 0
    assert (
        run(
            "write-warc",
            tmp_path / "allowed",
            "2025-04-01T00:00:00Z",
            os.path.relpath(archive_dir),
        )
        == 0
    )
    assert run("hash-replica", archive_dir, tmp_path / "before") == 0
    # Truncate the file to simulate corruption.
    (warc_file,) = archive_dir.glob("*.warc.gz")
    warc_file.write_bytes(warc_file.read_bytes()[:-3])
    assert run("hash-replica", archive_dir, tmp_path / "after") == 0
    assert (
        run(
            "audit-replicas",
            tmp_path / "before",
            tmp_path / "after",
            tmp_path / "findings",
        )
        == 3
    )
    assert read_output_rows(tmp_path / "findings", "finding", "url") == [
        ("corrupt", None),
        ("good", "http://example.org/"),
    ]
