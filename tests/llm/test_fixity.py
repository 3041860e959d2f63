"""Tests for WARC I/O and fixity audits, using synthetic pages and simulated corruption."""

import gzip
import hashlib
from datetime import UTC, datetime
from itertools import accumulate

import pytest

from barcast.llm.fixity import MerkleTrees
from barcast.llm.warc import extract_hashed_records, read_archives, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import make_dataframe, collect_sorted_tuples

ARCHIVES_DDL = "replica string, archive string, content binary"


def make_record(record_id: int, body: bytes) -> bytes:
    header = b"WARC/1.0\r\nWARC-Record-ID: <id:%d>\r\ncontent-length: %d" % (
        record_id,
        len(body),
    )
    return b"%b\r\n\r\n%b\r\n\r\n" % (header, body)


RECORDS = [
    make_record(record_id, generate_text(600, record_id).encode())
    for record_id in range(500)
]
OFFSETS = [0, *accumulate(map(len, RECORDS))]
INTACT_ARCHIVE = b"".join(RECORDS)


def corrupt_bytes(content: bytes, *offsets: int) -> bytes:
    corrupted = bytearray(content)
    for offset in offsets:
        corrupted[offset] ^= 1
    return bytes(corrupted)


def test_pages_round_trip_byte_for_byte(spark, tmp_path):
    bodies = [*EDGE_CASE_TEXTS, RECORDS[0].decode()]
    pages = [(i, f"http://example.com/{i}\r\n", html) for i, html in enumerate(bodies)]
    pages_df = make_dataframe(
        spark, [*pages, (None, None, None)], "page_id long, url string, html string"
    )
    archive_dir = tmp_path / "crawl [1]"
    write_archives(
        with_clashing_columns(pages_df),
        str(archive_dir),
        datetime(2025, 1, 2, tzinfo=UTC),
        3,
    )
    actual = {}
    for row in extract_hashed_records(
        read_archives(spark, str(archive_dir), "disk")
    ).collect():
        record_bytes = (archive_dir / row.archive).read_bytes()[row.offset :][
            : row.length
        ]
        assert hashlib.sha256(record_bytes).digest() == row.digest
        assert row.record_id.startswith("<urn:uuid:")
        actual[row.target_uri] = record_bytes.split(b"\r\n\r\n", 2)[2][:-4].decode()
    expected = {
        f"http://example.com/{i}%0D%0A": html or "" for i, html in enumerate(bodies)
    }
    assert actual == expected | {"about:blank": ""}


@pytest.fixture(scope="module")
def audit(spark):
    gzip_members = [gzip.compress(record, mtime=0) for record in RECORDS[:3]]
    gzip_archive = b"".join(gzip_members)
    length_digit_offset = OFFSETS[9] + RECORDS[9].index(b"\r\n\r\n") - 2
    replicas = {
        "sound": (INTACT_ARCHIVE, INTACT_ARCHIVE, INTACT_ARCHIVE),
        "bodies": (
            corrupt_bytes(INTACT_ARCHIVE, OFFSETS[3] + 900, OFFSETS[499] + 900),
            INTACT_ARCHIVE,
            INTACT_ARCHIVE,
        ),
        "frames": (
            INTACT_ARCHIVE,
            corrupt_bytes(
                INTACT_ARCHIVE, OFFSETS[5], length_digit_offset, OFFSETS[21] - 1
            ),
            INTACT_ARCHIVE,
        ),
        "ends": (
            INTACT_ARCHIVE,
            INTACT_ARCHIVE[: OFFSETS[498] + 10],
            INTACT_ARCHIVE + b"junk",
        ),
        "order": (*[RECORDS[0] + RECORDS[1]] * 2, RECORDS[1] + RECORDS[0]),
        "lost": (RECORDS[0], RECORDS[0]),
        "tie": (make_record(0, b"a"), make_record(0, b"b")),
        "members.gz": (
            gzip_archive,
            gzip_archive,
            corrupt_bytes(gzip_archive, len(gzip_members[0]) + 200),
        ),
        None: (b"", None, b""),
    }
    rows = [
        (r, name, content)
        for name in replicas
        for r, content in zip("abc", replicas[name])
    ]
    archives_df = with_clashing_columns(
        make_dataframe(spark, [*rows, rows[0], ("z", "sound", b"?")], ARCHIVES_DDL)
    )
    report = MerkleTrees.build(archives_df).audit(list("abc")).collect()
    return lambda name: sorted(
        (r.replica, r.status, r.offset) for r in report if r.archive == name
    )


def expected_intact_rows(replicas: str) -> list[tuple]:
    return [(replica, "intact", 0) for replica in replicas]


def test_identical_and_empty_replicas_are_intact(audit):
    assert audit("sound") == audit("") == expected_intact_rows("abc")


def test_bit_flip_at_any_position_is_traced_to_its_record(audit):
    assert audit("bodies") == [
        ("a", "altered", OFFSETS[i]) for i in (3, 499)
    ] + expected_intact_rows("bc")
    altered_rows = [("b", "altered", OFFSETS[i]) for i in (5, 9, 20)]
    assert audit("frames") == expected_intact_rows(
        "a"
    ) + altered_rows + expected_intact_rows("c")
    second_member_offset = len(gzip.compress(RECORDS[0], mtime=0))
    assert audit("members.gz") == [
        *expected_intact_rows("ab"),
        ("c", "altered", second_member_offset),
    ]


def test_reports_missing_unexpected_and_reordered_records(audit):
    truncated_rows = [("b", "altered", OFFSETS[498]), ("b", "missing", OFFSETS[499])]
    assert audit("ends") == [
        *expected_intact_rows("a"),
        *truncated_rows,
        ("c", "unexpected", len(INTACT_ARCHIVE)),
    ]
    assert audit("lost") == [*expected_intact_rows("ab"), ("c", "missing", 0)]
    assert audit("order")[:3] == [*expected_intact_rows("ab"), ("c", "altered", 0)]


def test_tie_resolves_to_first_replica(audit):
    assert audit("tie") == [
        *expected_intact_rows("a"),
        ("b", "altered", 0),
        ("c", "missing", 0),
    ]


def test_traverses_only_mismatched_subtree(spark):
    rows = [
        ("a", "x", INTACT_ARCHIVE),
        ("b", "x", corrupt_bytes(INTACT_ARCHIVE, OFFSETS[450] + 500)),
    ]
    suspects_df = MerkleTrees.build(
        make_dataframe(spark, rows, ARCHIVES_DDL)
    ).suspect_records(["a", "b"])
    offsets_in_range = [
        offset for offset in OFFSETS if offset >> 16 == OFFSETS[450] >> 16
    ]
    assert collect_sorted_tuples(suspects_df, "replica", "offset") == [
        (r, offset) for r in "ab" for offset in offsets_in_range
    ]


def test_empty_input_returns_empty_report(spark):
    assert (
        MerkleTrees.build(make_dataframe(spark, [], ARCHIVES_DDL))
        .audit(["a", "b"])
        .collect()
        == []
    )
