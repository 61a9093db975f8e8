"""WARC archives: what is written comes back, and damage costs only the records it hits."""

import gzip
import hashlib
import os
import random

from tripflow.llm import warc

SCHEMA = "page_id long, url string, html string, path string, digest int"


def pages(spark):
    long = "<p>né</p>" * 300
    rows = [(i, f"http://a.example/{i}?q=é x\n", f"<b>{i}</b>" * (1 + 40 * i), "x", 0) for i in range(30)]
    rows += [(100 + i, "http://b.example/", long, "x", 0) for i in range(9)] + [(120, None, "short", "x", 0), (121, "", "short", "x", 0)]
    rows += [(130, "u", None, "x", 0), (131, "u", "", "x", 0), (140, "u", long * 2, "x", 0), (140, "u", long * 2, "x", 0), (None, "u", long, "x", 0), (None, "u", "x", "x", 0)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_pages_come_back_with_revisits(spark, scratch):
    rows, df = pages(spark)
    warc.write_archives(df, f"{scratch}/a", archive_bytes=4000)
    got = warc.read_archives(spark, f"{scratch}/a", payloads=True).collect()
    want = []
    for key, _, html, *_ in rows:
        payload = (html or "").encode()
        same = [r[0] for r in rows if r[2] == html and r[0] is not None]
        first = max(same) if len(payload) >= 1000 and same else None
        revisit = first is not None and first != key
        want.append((str(key), len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", str(first) if revisit else "", b"" if revisit else payload))
    assert all(r.problem is None for r in got) and len({r.path for r in got}) > 3
    assert sorted((str(r.record_id and int(r.record_id)), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or "", bytes(r.payload or b"")) for r in got) == sorted(want)
    warc.write_archives(df.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def members(n=12):
    return [warc.record(i, f"http://a.example/{i}", random.Random(i).randbytes(500 + i), None, False, "2024-01-01T00:00:00Z") for i in range(n)]


def read(data):
    found = list(warc.salvage(data))
    return [int(r["record_id"]) for r in found if "problem" not in r], [(r["start"], r["end"]) for r in found if "problem" in r]


def test_damage_costs_only_the_records_it_hits():
    """The archives are made up and damaged on purpose."""
    parts = members()
    starts = [sum(map(len, parts[:i])) for i in range(13)]
    whole = b"".join(parts)
    assert read(whole) == (list(range(12)), [])
    torn = bytearray(whole)
    torn[starts[3] + 200] ^= 255
    torn[starts[7]] = 0  # this one has lost its mark
    assert read(bytes(torn)) == ([0, 1, 2, 4, 5, 6, 8, 9, 10, 11], [(starts[3], starts[4]), (starts[7] + 1, starts[8])])
    assert read(whole[: starts[5] + 90]) == ([0, 1, 2, 3, 4], [(starts[5], starts[5] + 90)])
    assert read(b"noise" + whole + b"\0" * 9) == (list(range(12)), [(0, 5)])
    assert read(b"") == ([], []) and read(b"only noise") == ([], [(0, 10)])
    plain = [gzip.decompress(p) for p in parts]
    cut_short = plain[4][:-300]  # its length leads into the next record, which must not be lost
    assert read(b"".join(plain[:4]) + cut_short + b"".join(plain[5:])) == ([0, 1, 2, 3, *range(5, 12)], [(sum(map(len, plain[:4])), sum(map(len, plain[:4])) + len(cut_short))])
    once = gzip.compress(b"".join(plain))  # one member with all records, broken off
    got, gaps = read(once[: len(once) // 2])
    assert got == list(range(len(got))) and 4 <= len(got) < 12 and gaps == [(0, len(once) // 2)]


def test_every_flipped_byte_keeps_the_others():
    parts = members(4)
    whole = b"".join(parts)
    for at in range(len(parts[0]), len(parts[0]) + len(parts[1]), 37):
        torn = bytearray(whole)
        torn[at] ^= 0x55
        got, _ = read(bytes(torn))
        assert [i for i in got if i != 1] == [0, 2, 3], at


def test_files_with_gaps_name_them(spark, scratch):
    os.mkdir(f"{scratch}/d")
    parts = members(3)
    with open(f"{scratch}/d/a.warc.gz", "wb") as file:
        file.write(parts[0] + parts[1][:100] + parts[2])  # broken off on purpose
    rows = warc.read_archives(spark, f"{scratch}/d").orderBy("start").collect()
    assert [(r.record_id, r.problem is None) for r in rows] == [("0", True), (None, False), ("2", True)]
    assert rows[1].end - rows[1].start == 100 and rows[1].path.endswith("a.warc.gz")
