"""Quality scores, hard negatives and token alignment against plain versions. All texts here are made up."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagewright.llm import alignment, compression, jobs
from pagewright.llm.hard_negatives import mine_hard_negatives
from pagewright.llm.staging import stage
from pagewright.llm.tokens import byte_letters, vocabulary_path

ODD = ["The same words", "the same words, tokenised; twice\n\n", None, "", " ", "ÄÖ 你好 ½ ▁ x", "<|endoftext|> and <s> are text",
       "a" * 5000, "  \t x", "\x00\x07é", "naïve 12345 don't", "Ünï 你好吗 🙂🙂", "The same words", "word " * 800]


def plain_alignment(texts):
    """Groups and links, token by token."""
    a_side = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))
    letters = {letter: byte for byte, letter in byte_letters().items()}
    rows, holders = [], defaultdict(set)
    for n, text in enumerate(texts):
        a = b = []
        if text:
            a = [(i, len(a_side.id_to_token(i))) for i in a_side.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, b_side.id_to_piece(i)) for i in b_side.encode(text)]
            b = [(i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
            joined = bytes(letters[c] for i, _ in a for c in a_side.id_to_token(i))
            if not joined == b"".join(p for _, p in b) == (" " + text).encode():
                a = b = []
        ends = [np.cumsum([0, *sizes]) for sizes in ([s for _, s in a], [len(p) for _, p in b])]
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups = [tuple([i for (i, *_), end in zip(side, where[1:]) if low < end <= high] for side, where in zip((a, b), ends))
                  for low, high in zip(shared, shared[1:])]
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        for pair in links:
            holders[pair].add(n)
        rows.append((len(a), len(b), groups, links))
    best = Counter()
    for (x, _), held in holders.items():
        best[x] = max(best[x], len(held))
    for n_a, n_b, groups, links in rows:
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        yield (n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if len(holders[p]) == best[p[0]]),
               sum(n * len(holders[p]) for p, n in links.items()), hashlib.sha256(written.encode()).hexdigest() if n_a else "")


@pytest.mark.parametrize("sizes", [None, (20, 50)])
def test_alignment_equals_a_token_by_token_version(spark, tmp_path, sizes, monkeypatch):
    if sizes:  # many chunks and many steps of every product
        monkeypatch.setattr(alignment, "CHUNK", sizes[0])
        monkeypatch.setattr(alignment, "AT_ONCE", sizes[1])
        rows = alignment.align_chunk(ODD, alignment.vocabularies(vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")), 0)
        assert [(r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) for r in rows] == [p[:4] for p in plain_alignment(ODD)]
        return
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").withColumns({"chunk": F.lit("mine"), "pairs": F.lit(1)})
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(row)[1:] for row in sorted(jobs.token_alignment(spark, str(tmp_path)).collect())]
    assert found == list(plain_alignment(ODD))


def test_alignment_of_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align_tokens(none, vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model"))
    assert alignment.count_links(stage(aligned, "none")).count() == 0


def plain_negatives(rows, anchors, k, percent):
    rows = [(i, label, np.array(v)) for i, label, v in rows if i is not None and label is not None and v]
    out = []
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-int(v @ vector), i, other) for i, other, v in rows if i != anchor)
        for top, positive, _ in [s for s in scored if s[2] == label][:k]:
            fits = [s for s in scored if s[2] != label and percent * -top <= 100 * -s[0] <= 100 * -top][:k]
            out += [(anchor, positive, rank, i, -top, -score) for rank, (score, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [3, 40])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, spread):
    from pagewright.llm import hard_negatives
    monkeypatch.setattr(hard_negatives, "SHARD", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK", 8)
    monkeypatch.setattr(hard_negatives, "STEP", 16)
    rng = np.random.default_rng(spread)
    centres = rng.integers(-spread, spread + 1, (4, 6))
    rows = [(i, int(rng.integers(3)), (centres[i % 4] + rng.integers(-2, 3, 6)).tolist()) for i in range(600)]
    # Zero vectors, equal vectors, missing values and a label of its own.
    rows += [(600, 1, [0] * 6), (700, 0, rows[0][2]), (701, 1, rows[0][2]), (702, None, rows[0][2]), (703, 1, None), (704, 1, []), (None, 1, rows[0][2]),
             (800, 9, rows[0][2])]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, label int, vector array<long>, anchor string")
    found = mine_hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, set(range(0, 801, 20)), 5, 80)
    assert mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0


def test_repeated_anchor_blocks_are_not_broadcast(spark):
    table = spark.createDataFrame([(i, i % 2, [i, 1]) for i in range(40)], "vec_id long, label int, vector array<long>")
    found = mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert found.collect()
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_quality_scores_on_held_out_texts(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/../sf0.1/{name}.parquet") for name in ("documents", "labels"))
    scored = jobs.quality_scores(spark, f"{sf_dir}/../sf0.1")
    assert scored.count() == docs.count()
    held = scored.where("held_out").join(labels.where("quality is not null"), "doc_id").select("predicted", "quality").collect()
    right = [r.predicted == r.quality for r in held]
    assert len(right) > 1000 and sum(right) / len(right) > 0.97
    good = [r.predicted for r in held if r.quality == 1]
    assert sum(good) / len(good) > 0.99


def test_quality_scores_of_odd_texts_and_few_labels(spark):
    docs = spark.createDataFrame([(1, "good words"), (2, None), (3, ""), (3, "again"), (None, "no id"), (4, "long " * 50000)], "doc_id long, text string")
    docs = docs.withColumns({"score": F.lit("mine"), "label": F.lit("x")})
    labels = spark.createDataFrame([(1, 1), (3, 1), (4, None), (None, 0), (99, 0)], "doc_id long, quality int")
    for some in (labels, labels.where("false")):
        rows = compression.score_quality(docs, compression.fit(docs, some)).collect()
        assert len(rows) == 6 and all(0 <= r.score <= 1 and r.label == "x" for r in rows)
        if some is not labels:
            assert {r.score for r in rows} == {0.5}
    assert compression.score_quality(docs.where("false"), compression.fit(docs.where("false"), labels)).count() == 0
