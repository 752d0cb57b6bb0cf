"""Sharding: even counts, gapless slots and few cut links."""

from collections import Counter, defaultdict

from specnorm.llm.sharding import assign_shards


def check(rows, items, shards):
    assert Counter((r.doc_id, r.group) for r in rows) == Counter(items)
    sizes = Counter(r.shard for r in rows)
    counts = [sizes.get(s, 0) for s in range(shards)]
    assert max(counts) - min(counts) <= 1
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    parts = defaultdict(set)
    for r in rows:
        parts[r.group].add(r.shard)
    return parts


def test_groups_stay_together_in_even_shards(spark):
    items = [(i, i // 3) for i in range(300)] + [(1000 + i, 10_000 + i) for i in range(500)] + [(i, None) for i in range(2000, 2101)]
    parts = check(assign_shards(spark.createDataFrame(items, "doc_id long, group long"), 7).collect(), items, 7)
    assert all(len(p) == 1 for g, p in parts.items() if g is not None and g < 1000)


def test_a_group_larger_than_a_shard_fills_few(spark):
    items = [(i, 1) for i in range(8000)] + [(10_000 + i, 2) for i in range(600)] + [(5, 2)] * 3 + [(20_000 + i, 100 + i) for i in range(11_400)]
    rows = assign_shards(spark.createDataFrame(items, "doc_id long, group long"), 10).collect()
    check(rows, items, 10)
    largest = lambda group, n: sum(k for _, k in Counter(r.shard for r in rows if r.group == group).most_common(n))
    assert largest(1, 5) >= 0.95 * 8000  # a shard holds 2000 and leaves a twentieth to unlinked items
    assert largest(2, 1) >= 0.95 * 603


def test_empty_and_small_tables(spark):
    frame = spark.createDataFrame([(1, 1), (2, 1), (None, None)], "doc_id long, group long")
    assert assign_shards(frame.limit(0)).count() == 0
    check(assign_shards(frame).collect(), [(1, 1), (2, 1), (None, None)], 24)
