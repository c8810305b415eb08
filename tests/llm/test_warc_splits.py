import gzip
import io
import random
import uuid

import pytest

from chattermill.llm import warc
from chattermill.llm.fixity import MerkleTree
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_text


def record(record_id, content):
    return warc.build_resource_record(
        uuid.UUID(int=record_id),
        f"http://example.org/{record_id}",
        "2025-04-01T00:00:00Z",
        content,
    )


@pytest.mark.parametrize("gzipped", [False, True])
def test_split_scan_matches_full_scan_for_any_split_size(gzipped):
    records = [record(n, make_text(n, n * n % 90).encode()) for n in range(12)]
    valid_content = b"".join(
        gzip.compress(raw_record, mtime=0) if gzipped else raw_record
        for raw_record in records
    )
    rng = random.Random(1)
    for split_size in [
        1,
        2,
        len(records[0]),
        *(rng.randrange(3, 2000) for _ in range(40)),
    ]:
        # Simulate corruption with random truncation and bit flips.
        content = bytearray(
            valid_content[rng.randrange(2) : len(valid_content) - rng.randrange(2)]
        )
        for offset in rng.sample(range(len(content)), rng.randrange(5)):
            content[offset] ^= 0x10
        file, starts = io.BytesIO(content), range(0, len(content), split_size)
        segments = [
            segment
            for start in starts
            for segment in warc.scan_segments(file, gzipped, start, start + split_size)
        ]
        assert segments == list(warc.scan_segments(file, gzipped))
        assert sum(segment.length for segment in segments) == len(content)


def test_nested_records_are_not_merkle_leaves_when_file_is_split(spark, tmp_path):
    nested_records = b"".join(
        record(100 + n, make_text(n, 5).encode()) for n in range(6)
    )
    content = (
        record(1, b"first") + record(2, nested_records) + b"junk" + record(3, b"last")
    )
    (tmp_path / "nested.warc").write_bytes(content)
    leaves_df = MerkleTree.build(spark, str(tmp_path), split_bytes=300).level(5)
    expected = [
        segment[:4]
        for segment in warc.scan_segments(io.BytesIO(content), gzipped=False)
    ]
    assert len(expected) == 4
    assert (
        collect_sorted_rows(leaves_df, "offset", "length", "digest", "sound")
        == expected
    )
