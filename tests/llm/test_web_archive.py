"""Archives: round trip of made-up pages, record format, and the merge of sorted runs."""

import gzip
import hashlib
import random
import re
from pathlib import Path

import pytest

from jobsift.llm import web_archive

SCHEMA = "page_id bigint, url string, html string, digest string"
LONG = "<p>Été</p>\r\n\r\nWARC/1.1\0" * 20


def test_round_trip(spark, tmp_path):
    """Made-up pages: copies, short copies, missing values, repeated rows and content that looks like a record."""
    rows = [(5, "http://B.example/x", LONG, "clash"), (3, "https://www.a.example/?q=1", LONG, None), (9, None, LONG, None), (None, "http://c.example", LONG, None),
            (1, "http://a.example/ sp\r\nace", "short", None), (2, "http://[bad", "short", None), (4, "http://a.example/", None, None), (3, "https://www.a.example/?q=1", LONG, None),
            (7, "http://a.example/big", random.Random(1).randbytes(9_000_000).hex(), None)]
    web_archive.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{tmp_path}/a")
    got = web_archive.read_captures(spark, f"{tmp_path}/a").collect()
    size, digest = len(LONG.encode()), hashlib.sha256(LONG.encode()).hexdigest()
    found = sorted((x.page_id or 0, x.record_type, x.refers_to, x.payload_bytes) for x in got)
    assert found == [(0, "response", None, size), (1, "response", None, 5), (2, "response", None, 5), (3, "response", None, size), (3, "response", None, size),
                     (4, "response", None, 0), (5, "revisit", 3, size), (7, "response", None, 18_000_000), (9, "revisit", 3, size)]
    assert {x.payload_digest for x in got if x.payload_bytes == size} == {digest}
    order = [(x.url_key, x.captured_at, x.page_id or 0) for x in got]
    assert order == sorted(order)
    assert "example,a)/" in {x.url_key for x in got}
    # The index leads to single records, and a whole archive is one gzip file.
    for x in got:
        path, = Path(tmp_path, "a").glob(x.archive)
        record = gzip.decompress(path.read_bytes()[x.offset:x.offset + x.length])
        assert re.match(rb"WARC/1\.1\r\nWARC-Type: " + x.record_type.encode(), record)
        assert gzip.decompress(path.read_bytes()).count(record) >= 1


def test_damaged_archive_is_an_error(spark, tmp_path):
    web_archive.write_archives(spark.createDataFrame([(1, "http://a.example", LONG, None)], SCHEMA), f"{tmp_path}/a")
    path, = Path(tmp_path, "a").glob("part-*")
    Path(tmp_path, "cut").write_bytes(path.read_bytes()[:-30])
    with pytest.raises(Exception, match="archive ends"):
        web_archive.read_captures(spark, f"{tmp_path}/cut")


def test_no_pages(spark, tmp_path):
    web_archive.write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/a")
    assert web_archive.read_captures(spark, f"{tmp_path}/a").collect() == []


@pytest.mark.parametrize("n_runs", [0, 1, 2, 3, 7, 16])
def test_merge_of_runs(n_runs):
    r = random.Random(n_runs)
    runs = [sorted((r.randrange(9), k, n) for n in range(r.randrange(6))) for k in range(n_runs)]
    assert list(web_archive.merged([iter(run) for run in runs])) == sorted(row for run in runs for row in run)
