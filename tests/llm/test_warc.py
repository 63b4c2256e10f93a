import gzip

from vigil.llm import warc

PAGES = [(3, "http://a/ b\r\nX: y", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "http://é/", None), (4, "u", ""), (5, "u", "x" * 100_000), (1, None, "<p>same</p>"), (6, "u", "é\r\n\r\n\0"), (None, "u", "no id")]


def pages(spark, rows=PAGES):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_round_trip(spark):
    rows = warc.read_archives(warc.write_archives(pages(spark))).collect()
    assert len(rows) == len(PAGES) and not any(r["problem"] for r in rows)
    texts = {i: html or "" for i, _, html in PAGES}
    by_id = {r["record_id"][10:-1]: r for r in rows}
    for i, html in texts.items():
        r = by_id["" if i is None else str(i)]
        assert r["payload_digest"] == warc.digest(html.encode()) and r["payload_bytes"] == len(html.encode())
        refers = {3: "<urn:page:1>", 4: "<urn:page:2>"}.get(i)
        assert (r["record_type"], r["refers_to"]) == ("revisit" if refers else "response", refers)
        assert r["payload"] == (None if refers else html.encode())


def test_small_payloads_are_stored_each_time(spark):
    rows = warc.read_archives(warc.write_archives(pages(spark), smallest=12)).collect()
    assert {r["record_type"] for r in rows} == {"response"}


def test_archives_are_plain_gzip_files(spark):
    content = warc.write_archives(pages(spark, PAGES[:1])).first()["content"]
    assert gzip.decompress(content).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")


def test_damage_costs_one_record(spark):
    # The damaged archives are made up for this test.
    records = [warc.record(i, "u", b"page %d" % i * 50, None, "2025-01-01T00:00:00Z") for i in range(4)]
    broken = bytearray(b"".join(records))
    broken[len(records[0]) + 40] ^= 0xFF
    lying = gzip.compress(gzip.decompress(records[0]).replace(b"page 0", b"page 9", 1))
    archives = [("broken", bytes(broken)), ("cut", b"".join(records)[:-9]), ("lying", lying), ("other", gzip.compress(b"text")), ("none", None), ("empty", b"")]
    rows = warc.read_archives(spark.createDataFrame(archives, "archive string, content binary")).collect()
    found = {}
    for r in rows:
        found.setdefault(r["archive"], []).append(r["problem"])
    assert found["broken"].count(None) == 3 and len(set(found["broken"])) == 2
    assert found["cut"] == [None, None, None, "truncated"]
    assert found["lying"] == ["wrong block digest"] and found["other"] == ["not a record"]
    assert not {"none", "empty"} & set(found)


def test_empty_table(spark):
    assert warc.read_archives(warc.write_archives(pages(spark, []))).count() == 0
