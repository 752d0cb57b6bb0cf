"""The audit against a comparison of all records; damage is made up for the test."""

import random

from specnorm.llm import fixity

SCHEMA = "archive long, offset long, page_id long, record string"


def test_damage_equals_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 64)
    monkeypatch.setattr(fixity, "FAN_OUT", 4)
    random.seed(6)
    kept = {(a, 7 * i): f"record {i % 5}" for a in (0, 1, 2, None) for i in range(300)}
    kept[3, 10**6] = None
    other = dict(kept)
    for key in random.sample(list(kept), 25):
        other[key] = "damaged" if random.random() < 0.5 else other.pop(key) and None
        if other[key] is None:
            del other[key]
    other[9, 5] = "extra"
    rows = lambda d: spark.createDataFrame([(a, o, o, r) for (a, o), r in d.items()], SCHEMA)
    want = {(*k, "extra" if k not in kept else "missing" if k not in other else "changed")
            for k in kept.keys() | other.keys() if kept.get(k, 0) != other.get(k, 0)}
    assert {(r.archive, r.offset, r.damage) for r in fixity.locate_damage(rows(kept), rows(other)).collect()} == want
    assert fixity.locate_damage(rows(kept), rows(kept)).isEmpty()


def test_records_follow_each_other(spark):
    pages = spark.createDataFrame([(1, "u", "é"), (2, None, None), (None, "v", "x"), (2, None, None)], "page_id long, url string, html string")
    rows = fixity.warc_records(pages).where("archive = 0").orderBy("offset").collect()
    assert [r.offset for r in rows] == [sum(len(x.record.encode()) for x in rows[:i]) for i in range(3)]
    assert "Content-Length: 2\r\n\r\né\r\n" in rows[0].record
    assert fixity.locate_damage(fixity.warc_records(pages.limit(0)), fixity.warc_records(pages.limit(0))).isEmpty()
