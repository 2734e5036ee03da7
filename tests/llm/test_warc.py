import base64
import gzip
import hashlib
from collections import Counter

import pytest

from sluiceway.llm import queries, warc, warc_format
from tests.llm.samples import collect_multiset

SCHEMA = "page_id bigint, url string, html string, file string, original string"
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (7, "http://b.example/é", "<p>same</p>"),
    (7, "http://b.example/é", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (2, None, None),
    (3, "http://d.example/\r\nWARC-Type: revisit", ""),
    (4, "http://e.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n😀"),
    (5, "http://f.example/", "long " * 2_000_000),
]


def make_pages_df(spark, pages):
    return spark.createDataFrame(
        [(*page, "x", "y") for page in pages], SCHEMA
    ).repartition(3)


def read_warc_records(archive_dir):
    files = sorted(archive_dir.glob("*.warc.gz"))
    return [
        record for file in files for record in warc_format.read_records(f"file:{file}")
    ]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    crawl_dir, deduped_dir = (
        tmp_path_factory.mktemp("web archive") / name for name in ("crawl", "unique")
    )
    warc.write_archive(make_pages_df(spark, PAGES), str(crawl_dir))
    warc.deduplicate_archive(spark, str(crawl_dir), str(deduped_dir), keep="largest")
    return crawl_dir, deduped_dir


def test_page_payloads_round_trip(spark, archives):
    expected = Counter((page_id, (html or "").encode()) for page_id, _, html in PAGES)
    for archive_dir in archives:
        assert (
            collect_multiset(
                warc.read_pages(spark, str(archive_dir)), "page_id", "payload"
            )
            == expected
        )


def test_deduplicates_payloads_and_regenerates_headers(archives):
    old_ids = {
        record.get("WARC-Record-ID") for record in read_warc_records(archives[0])
    }
    records = read_warc_records(archives[1])
    records_by_id = {record.get("WARC-Record-ID"): record for record in records}
    assert len(records_by_id) == len(records) and not old_ids & records_by_id.keys()

    response_page_ids = [
        r.get(warc.PAGE_ID_HEADER) for r in records if r.get("WARC-Type") == "response"
    ]
    revisits = [r for r in records if r.get("WARC-Type") == "revisit"]
    assert sorted(response_page_ids) == ["3", "4", "5", "7"] and len(revisits) == 4
    for revisit in revisits:
        original = records_by_id[revisit.get("WARC-Refers-To")]
        assert revisit.head_and_payload()[1] == b""
        assert revisit.get("WARC-Payload-Digest") == original.get("WARC-Payload-Digest")
        assert revisit.get("WARC-Refers-To-Target-URI") == original.get(
            "WARC-Target-URI"
        )
    for record in records:
        digest = base64.b32encode(hashlib.sha1(record.block).digest()).decode()
        assert record.get("WARC-Block-Digest") == f"sha1:{digest}"


def test_payloads_below_min_bytes_are_not_deduplicated(spark, archives, tmp_path):
    warc.deduplicate_archive(
        spark, str(archives[0]), str(tmp_path / "out"), min_bytes=1
    )
    headers = warc.read_headers(spark, str(tmp_path / "out")).filter(
        "record_type = 'response'"
    )
    assert sorted(row["page_id"] for row in headers.collect()) == [1, 2, 3, 4, 5]


def test_preserves_records_from_other_crawlers(spark, tmp_path):
    def make_record(record_type, record_id, block, extra_headers=""):
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:x:{record_id}>\r\n{extra_headers}"
        return f"{header}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()

    digest_header = (
        f"WARC-Payload-Digest:\r\n sha1:{warc_format.sha1_base32(b'body')}\r\n"
    )
    external_ref_headers = (
        "WARC-Payload-Digest: sha1:AAAA\r\nWARC-Refers-To: <urn:x:99>\r\n"
    )
    (source_dir := tmp_path / "in").mkdir()
    request = make_record("request", 2, "", "WARC-Concurrent-To: <urn:x:1>\r\n")
    (source_dir / "a.warc").write_bytes(make_record("response", 1, "body") + request)
    (source_dir / "b.warc.gz").write_bytes(
        gzip.compress(
            make_record("revisit", 3, "", digest_header)
            + make_record("revisit", 4, "", external_ref_headers)
        )
    )
    warc.deduplicate_archive(spark, str(source_dir), str(tmp_path / "out"))

    records = read_warc_records(tmp_path / "out")
    (response_id,) = [
        r.get("WARC-Record-ID") for r in records if r.get("WARC-Type") == "response"
    ]
    ref_counts = Counter(
        r.get("WARC-Concurrent-To") or r.get("WARC-Refers-To") for r in records
    )
    assert ref_counts[response_id] == 2 and ref_counts["<urn:x:99>"] == 1
    assert collect_multiset(
        warc.read_pages(spark, str(tmp_path / "out")), "payload"
    ) == {
        (b"body",): 2,
        (None,): 1,
    }


def test_truncated_file_raises_error(tmp_path):
    # The record is deliberately truncated.
    (file := tmp_path / "cut.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: 10\r\n\r\nabc"
    )
    with pytest.raises(ValueError, match="cut.warc is damaged"):
        list(warc_format.read_records(f"file:{file}"))


def test_existing_archive_is_not_overwritten(spark, archives):
    with pytest.raises(FileExistsError):
        warc.write_archive(make_pages_df(spark, PAGES), str(archives[0]))


@pytest.mark.parametrize("htmls", [[], ["é", None, "é", "", "b", "é"]])
def test_revisit_report_matches_reference(spark, tmp_path, htmls):
    pages = [(page_id, None, html) for page_id, html in enumerate(htmls)]
    make_pages_df(spark, pages).write.parquet(str(tmp_path / "pages.parquet"))
    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            n for n, _, other_html in pages if (other_html or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected[(page_id, len(payload), digest, *type_and_ref)] += 1
    assert (
        collect_multiset(queries.warc_revisits(spark, str(tmp_path)), "*") == expected
    )
