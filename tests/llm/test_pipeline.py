"""Stages of the corpus pipeline on small tables. All texts here are made up."""

import corpus_pipeline


def words(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def cleaned(spark, rows):
    """What line dedup and near-duplicate removal leave, as a text per id."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.without_common_lines(spark, docs, "")
    return {r.doc_id: r.text for r in corpus_pipeline.one_of_near_duplicates(spark, left, "").collect()}


def test_one_of_many_copies_stays_whole(spark):
    exact = "\n".join(words(f"exact{k}x", 8) for k in range(5))
    near = [words(f"near{k}x", 20) for k in range(10)]
    rows = [(i, exact) for i in range(1, 31)]
    # Each near copy has one word more in half of its lines, so half of the lines are shared by all.
    rows += [(100 + i, "\n".join(f"{line} own{i}" if k % 2 else line for k, line in enumerate(near))) for i in range(15)]
    rows += [(200 + i, f"menu home about contact\n{words(f'page{i}x', 30)}") for i in range(12)]
    found = cleaned(spark, rows)
    assert found == {1: exact, 100: rows[30][1]} | {200 + i: words(f"page{i}x", 30) for i in range(12)}


def test_documents_of_common_lines_alone_are_left_whole(spark):
    pool = [words(f"part{k}x", 10) for k in range(12)]
    rows = [(i, "\n".join(pool[(i + k) % 12] for k in range(6))) for i in range(12)]
    rows += [(50 + i, "\n".join(pool[(i + 5 * k) % 12] for k in range(6))) for i in range(12)]
    found = cleaned(spark, rows)
    assert found and all(found[i] == text for i, text in rows if i in found)


def test_other_texts_of_a_repeated_id_stay(spark):
    one, two, three = (words(name, 30) for name in ("one", "two", "three"))
    rows = [(1, one), (1, two), (1, two), (2, two + " more"), (3, three), (0, three), (None, one), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(1, one), (1, two), (0, three), (None, one), (None, one)], key=repr)
