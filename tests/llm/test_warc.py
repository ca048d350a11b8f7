import gzip
import hashlib
import random
import re
from base64 import b32encode

import pytest

from feedlens.llm import warc

SCHEMA = "page_id long, url string, html string"


def page(i, rng):
    return f"<p>{i} " + "".join(rng.choices("abc \r\né", k=rng.randint(0, 400))) + "</p>"


def archive(n=30, seed=1, packed=True):
    """Records of made-up pages, and where each begins."""
    rng = random.Random(seed)
    parts = [warc.write_record(i, f"http://a.example/{i}", page(i, rng).encode()) for i in range(n)]
    parts = parts if packed else [gzip.decompress(p) for p in parts]
    return b"".join(parts), [sum(map(len, parts[:i])) for i in range(n + 1)]


def read(data):
    found = list(warc.read_archive(data))
    pages = [int("".join(re.findall("[0-9]", r.fields.get("warc-record-id", ""))) or -1) for _, _, r in found if isinstance(r, warc.Record)]
    return pages, [(s, e) for s, e, r in found if isinstance(r, str)]


@pytest.mark.parametrize("packed", [True, False])
def test_damage_costs_only_the_records_it_touches(packed):
    data, starts = archive(packed=packed)
    assert read(data) == (list(range(30)), [])
    others = lambda *lost: [i for i in range(30) if i not in lost]
    rng = random.Random(2)
    for _ in range(60):  # one changed byte
        at = rng.randrange(len(data))
        hit = next(i for i in range(30) if at < starts[i + 1])
        broken = data[:at] + bytes([data[at] ^ 1 << rng.randrange(8)]) + data[at + 1:]
        pages, gaps = read(broken)
        # changes of the gzip header's time or of unchecked header fields do no harm
        assert (pages, gaps) in [(others(hit), [(starts[hit], starts[hit + 1])]), (others(), [])] or not packed and len(pages) >= 29
    cut = starts[7] + 40
    assert read(data[:cut] + data[starts[9] - 5:]) == (others(7, 8), [(starts[7], cut + 5)])
    noise = b"noise \x1f\x8b\x08 WARC/1.1 noise"
    assert read(data[:starts[4]] + noise + data[starts[4]:]) == (others(), [(starts[4], starts[4] + len(noise))])
    assert read(data[:starts[29] + 30]) == (others(29), [(starts[29], starts[29] + 30)])
    assert read(data[9:])[0] == others(0)
    assert read(b"") == ([], []) and read(b"x" * 1000) == ([], [(0, 1000)])


def test_a_member_may_hold_many_records():
    data, _ = archive(packed=False)
    assert read(gzip.compress(data)) == (list(range(30)), [])


def test_pages_come_back_from_their_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 3 << 20)
    rng = random.Random(3)
    rows = [(i, f"http://a.example/{i}", page(i, rng)) for i in range(40)]
    rows += [(100 + i, "http://a.example/copy", rows[5][2]) for i in range(60)]
    rows += [(200, None, None), (201, "", ""), (202, "a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"), (None, "u", "no id"), (None, "u", rows[5][2]),
             (-3, "u", rows[6][2]), (7, "u", rows[7][2]), (300, "u", "long " * 4_000_000)]
    warc.write_pages(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{tmp_path}/archives")
    found = warc.read_pages(spark, f"{tmp_path}/archives")
    smallest = {}
    for i, _, html in rows:
        smallest[html or ""] = min(smallest.get(html or "", 1 << 60), 1 << 60 if i is None else i)
    expected = []
    for i, url, html in rows:
        data, first = (html or "").encode(), smallest[html or ""]
        revisit = first not in (i, 1 << 60)
        expected.append((i or 0, len(data), b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response",
                         first if revisit else None, None if revisit else hashlib.md5(data).hexdigest()))
    got = [(r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else hashlib.md5(r.payload).hexdigest())
           for r in found.collect()]
    assert found.filter("damage IS NOT NULL").count() == 0
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert {r.url for r in found.filter("page_id IN (200, 202)").collect()} == {None, "a%20b%0D%0AWARC-Type:%20revisit"}


def test_damaged_files_are_reported(spark, tmp_path):
    data, starts = archive()
    (tmp_path / "a.warc.gz").write_bytes(data[:starts[3] + 20] + data[starts[4]:])
    (tmp_path / "empty.warc").write_bytes(b"")
    rows = warc.read_pages(spark, str(tmp_path)).collect()
    assert sorted(r.page_id for r in rows if r.damage is None) == [i for i in range(30) if i != 3]
    assert [(r.start, r.end, r.payload) for r in rows if r.damage] == [(starts[3], starts[3] + 20, None)]


def test_an_empty_table_has_no_records(spark, tmp_path):
    warc.write_pages(spark.createDataFrame([], SCHEMA), f"{tmp_path}/archives")
    assert warc.read_pages(spark, f"{tmp_path}/archives").count() == 0
