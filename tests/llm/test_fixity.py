"""Tests for WARC fixity checks. All archive corruption here is simulated."""

import gzip
import io
import random
import shutil
import uuid
from itertools import accumulate

import pytest

from chattermill.llm import warc
from chattermill.llm.fixity import MerkleTree, audit
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, make_text

DATE = "2025-01-01T00:00:00Z"
PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(record_id, body=None):
    html = body or make_text(record_id, 300).encode()
    return warc.build_resource_record(
        uuid.UUID(int=record_id), f"http://a.test/{record_id}", DATE, html
    )


def corrupt_byte(content, offset):
    return content[:offset] + bytes([content[offset] ^ 0x55]) + content[offset + 1 :]


def build_replica_tree(spark, replica_dir, files):
    replica_dir.mkdir()
    for name, content in files.items():
        (replica_dir / name).parent.mkdir(exist_ok=True)
        (replica_dir / name).write_bytes(content)
    return MerkleTree.build(spark, str(replica_dir))


@pytest.mark.parametrize("gzipped", [False, True])
def test_corrupt_byte_affects_only_its_segment(gzipped):
    rng = random.Random(1)
    bodies = [
        None,
        b"WARC/1.1\r\n\r\n\x1f\x8b\x08",
        bytes(3 << 20),
        rng.randbytes(9000),
    ]
    records = [record(i, body) for i, body in enumerate(bodies)]
    parts = [gzip.compress(part) if gzipped else part for part in records]
    content = b"".join(parts)
    offsets = [0, *accumulate(map(len, parts))]
    intact_segments = list(warc.scan_segments(io.BytesIO(content), gzipped))
    assert [
        (segment.offset, segment.sound, segment.url) for segment in intact_segments
    ] == [(offsets[i], True, f"http://a.test/{i}") for i in range(4)]
    for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
        for offset in (start, end - 1, *rng.sample(range(start, end), 5)):
            segments = list(
                warc.scan_segments(io.BytesIO(corrupt_byte(content, offset)), gzipped)
            )
            assert [segment[:2] for segment in segments] == [
                segment[:2] for segment in intact_segments
            ]
            assert [
                actual != intact for actual, intact in zip(segments, intact_segments)
            ] == [j == i for j in range(4)]


def test_pages_round_trip_and_copied_replica_has_same_merkle_root(spark, tmp_path):
    rows = [(n, f"http://a.test/{n}", make_text(n, 50)) for n in range(30)] + [
        (7, "http://a.test/again", "again")
    ] * 25
    rows += [(None, None, None), (31, "http://a.test/\r\nContent-Length: 1", "")]
    rows += [(32, "http://é.test/", make_text(1, 200_000))]
    pages_df = documents(spark, rows, PAGES_SCHEMA)
    record_counts = dict(
        warc.write_warc(
            pages_df, str(tmp_path / "one"), DATE, pages_per_file=10
        ).collect()
    )
    content = b"".join(
        gzip.decompress((tmp_path / "one" / name).read_bytes())
        for name in record_counts
    )
    assert len(record_counts) > 2 and sum(record_counts.values()) == len(rows)
    assert sorted(content.split(b"\r\n\r\n")[1::2]) == sorted(
        (html or "").encode() for *_, html in rows
    )

    shutil.copytree(tmp_path / "one", tmp_path / "two")
    trees = {
        name: MerkleTree.build(spark, str(tmp_path / name)) for name in ("one", "two")
    }
    assert trees["one"].level(5).filter("sound").select(
        "record_id"
    ).distinct().count() == len(rows)
    assert trees["one"].root() == trees["two"].root()
    assert audit(trees).collect() == []
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, str(tmp_path / "one"), DATE)


def test_audit_classifies_faults_and_reports_intact_replicas(spark, tmp_path):
    records = [record(n) for n in range(100)]
    intact_files = {
        "long.warc": b"".join(records),
        "a b/zipped 1%.warc.gz": gzip.compress(records[0]),
        "cut.warc": records[0] + records[1],
        "lost.warc": records[2],
        "forged.warc": record(3, b"true"),
        "shifted.warc": records[4],
        "fine.warc": records[5],
    }
    corrupted_files = intact_files | {
        "long.warc": b"".join(
            [*records[:70], corrupt_byte(records[70], 900), *records[71:]]
        ),
        "a b/zipped 1%.warc.gz": corrupt_byte(
            intact_files["a b/zipped 1%.warc.gz"], 500
        ),
        "cut.warc": records[0] + records[1][:500],
        "forged.warc": record(3, b"fake"),
        "shifted.warc": b"junk" + records[4],
    }
    del corrupted_files["lost.warc"]
    intact_tree = build_replica_tree(spark, tmp_path / "sound", intact_files)
    trees = {
        "a": intact_tree,
        "b": build_replica_tree(spark, tmp_path / "damaged", corrupted_files),
        "c": intact_tree,
    }

    findings_df = audit(trees)
    assert collect_sorted_rows(
        findings_df.filter("replica = 'b'"), "file", "offset", "finding"
    ) == [
        ("a b/zipped 1%.warc.gz", 0, "corrupt"),
        ("cut.warc", len(records[0]), "corrupt"),
        ("forged.warc", 0, "outvoted"),
        ("long.warc", sum(map(len, records[:70])), "corrupt"),
        ("lost.warc", 0, "absent"),
        ("shifted.warc", 0, "corrupt"),
        ("shifted.warc", 4, "moved"),
    ]
    assert collect_sorted_rows(
        findings_df.filter("file = 'long.warc' AND finding = 'good'"), "replica", "url"
    ) == [
        ("a", "http://a.test/70"),
        ("c", "http://a.test/70"),
    ]
    del trees["c"]
    assert (
        collect_sorted_rows(audit(trees).filter("file = 'forged.warc'"), "finding")
        == [("disputed",)] * 2
    )


def test_empty_input_produces_empty_replica(spark, tmp_path):
    assert (
        warc.write_warc(
            documents(spark, [], PAGES_SCHEMA), str(tmp_path / "none"), DATE
        ).collect()
        == []
    )
    empty_tree = MerkleTree.build(spark, str(tmp_path / "none"))
    assert audit({"a": empty_tree, "b": empty_tree}).collect() == []
    findings_df = audit(
        {
            "a": empty_tree,
            "b": build_replica_tree(spark, tmp_path / "some", {"x.warc": record(1)}),
        }
    )
    assert collect_sorted_rows(findings_df, "replica", "finding") == [
        ("a", "absent"),
        ("b", "good"),
    ]
