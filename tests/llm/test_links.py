"""Near duplicates and vector search against brute force. All texts here are made up."""

import random

import numpy as np

from pagewright.llm import near_dup, top_k
from pagewright.llm.components import connected_components


def brute_groups(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        before = dict(label)
        for i, one in sets.items():
            for j, two in sets.items():
                if one and two and 100 * len(one & two) >= percent * len(one | two):
                    label[i] = label[j] = min(label[i], label[j])
        if label == before:
            break
    return sorted((i, len(sets[i]), label[i]) for i in sets)


def edited(rng, words, share):
    return " ".join(rng.choice("abcdefgh") * 3 + str(rng.random()) if rng.random() < share else w for w in words)


def test_groups_equal_brute_force_also_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dup, "BLOCK", 12)
    monkeypatch.setattr(near_dup, "TYPICAL", 2)
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    texts = [edited(rng, base, rng.choice((0.005, 0.02, 0.05, 0.1))) for _ in range(90)] + [" ".join(base)] * 5
    texts += [None, "", " ", "one", "One", "one two", "entirely other words stand here"]
    rows = list(enumerate(texts, 1))
    found = near_dup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=3, percent=85)
    assert sorted(map(tuple, found.collect())) == brute_groups(rows, 3, 85)


def test_rows_without_an_id_are_linked_with_nothing(spark):
    rows = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (2, "A B C"), (2, "A B C")], "doc_id long, text string")
    found = near_dup.near_duplicates(rows).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found if r.doc_id) == [(2, 2), (2, 2), (4, 2)]
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert near_dup.near_duplicates(rows.where("false")).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 200).selectExpr("id", "id + 1 as next").union(spark.range(300, 302).selectExpr("id", "300L"))
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {i: 1 for i in range(1, 201)} | {300: 300, 301: 300}


def test_search_is_exact_with_ties_and_unsound_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD", 60)
    rng = np.random.default_rng(4)
    vectors = [[float(x) for x in rng.normal(size=8)] for _ in range(300)]
    vectors[50:90] = [vectors[50]] * 40
    rows = list(enumerate(vectors)) + [(900, None), (901, [1.0] * 7 + [None]), (902, [float("inf")] * 8), (903, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, e array<double>").select("vec_id", top_k.quantised("e").alias("vector"))
    found = sorted(map(tuple, top_k.top_k(table.where("vec_id % 25 = 0"), table, k=5).collect()))
    whole, expected = np.floor(np.array(vectors) * 1024).astype(int), []
    for q in range(0, 300, 25):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert found == expected


def test_repeated_blocks_are_not_broadcast(spark):
    table = spark.createDataFrame([(i, [i, 1]) for i in range(40)], "vec_id long, vector array<long>")
    found = top_k.top_k(table, table, k=2)
    assert len(found.collect()) == 80
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
