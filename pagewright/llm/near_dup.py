"""Near-duplicate texts by b-bit MinHash, confirmed on full shingle sets.

1. Every text is read once into the minima of ``N_HASHES`` hash functions over
   its word shingles. Bands of full minima give the candidate buckets; of each
   minimum only the lowest ``BITS`` bits are kept as the packed signature.
   Texts with equal shingle sets go on as one.
2. Texts that share a bucket are connected into candidate groups.
3. Within a group the similarity of two texts is estimated by counting equal
   signature fields, corrected for fields that agree by chance; a pair that is
   not clearly too far apart is confirmed on both full sets, unless the two
   are connected already.

No task holds a large group. Texts of a large group whose own shingles alone
rule out every link are set aside first. The rest is dealt into blocks that all
hold the group's most typical texts, which connects its bulk; only texts
outside the bulk are then compared with every block.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pagewright.llm.components import connected_components
from pagewright.llm.staging import stage, whole_texts

N_HASHES, BITS = 120, 4
#: Texts of a group compared in one task, and typical texts added to each block.
BLOCK, TYPICAL = 128, 8

_rng = np.random.default_rng(20)
BYTE_CODES = _rng.integers(0, 1 << 64, 256, np.uint64)
MULTIPLIERS = _rng.integers(0, 1 << 64, N_HASHES, np.uint64) | np.uint64(1)
OFFSETS = _rng.integers(0, 1 << 64, N_HASHES, np.uint64)
POWER = 0x9E3779B97F4A7C15
#: Bytes of a long text whose words are coded at once.
PART = 1 << 18
SPACE = re.compile(rb"[\x20\t-\r]")
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@lru_cache(4)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of the codes over all bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (codes ^ (codes >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)


def word_codes(text: bytes) -> np.ndarray:
    """A 64-bit code of every white-space delimited word, with A-Z in lower case."""
    codes, start = [], 0
    while len(text) - start > PART:
        gap = SPACE.search(text, start + PART)
        if not gap:
            break
        codes.append(_word_codes(text[start:gap.start()]))
        start = gap.start()
    codes.append(_word_codes(text[start:]))
    return np.concatenate(codes) if start else codes[0]


def _word_codes(text: bytes) -> np.ndarray:
    signs = np.frombuffer(text.lower() + b" ", np.uint8)
    space = IS_SPACE[signs]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    ends = np.flatnonzero(space & np.concatenate([[False], ~space[:-1]]))
    size = 1 << max(16, len(signs).bit_length())
    # Differences of a running polynomial, shifted back to the start of each word.
    running = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[signs] * _powers(POWER, size)[:len(signs)])])
    return mixed((running[ends] - running[starts]) * _powers(pow(POWER, -1, 1 << 64), size)[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct codes of the word shingles; a shorter text is one shingle."""
    words = word_codes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    codes = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        codes = codes * np.uint64(POWER) + words[k:len(words) - size + 1 + k]
    return np.unique(mixed(codes))


def minima(codes: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a non-empty set."""
    least = np.full(N_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(codes), 256):
        values = codes[at:at + 256, None] * MULTIPLIERS[None, :] + OFFSETS
        np.minimum(least, values.min(axis=0), out=least)
    return least


def rows_per_band(percent: int) -> int:
    """The most selective bands that miss a pair at the threshold once in 100,000 times at most."""
    return max(r for r in (1, 2, 3, 4, 5, 6, 8, 10)
               if r == 1 or (1 - (percent / 100) ** r) ** (N_HASHES // r) <= 1e-5)


def signature(least: np.ndarray) -> bytes:
    """The lowest ``BITS`` bits of every minimum, packed."""
    fields = (least & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    return (fields[::2] | fields[1::2] << BITS).tobytes() + bytes(-(N_HASHES * BITS // 8) % 8)


def estimates(signatures: np.ndarray, row: int) -> np.ndarray:
    """Estimated similarity of one signature to all, by counting the fields that differ."""
    differ = signatures ^ signatures[row]
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    same = 1 - np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64) / N_HASHES
    chance = 0.5 ** BITS
    return (same - chance) / (1 - chance)


def _link(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Confirmed links that connect the texts of one block, at most one fewer than texts."""
    ids, texts = table["id"].to_pylist(), table["text"]
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(len(ids), -1)
    root, sets, links = list(range(len(ids))), {}, []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def codes(i: int) -> np.ndarray:
        if i not in sets:
            sets[i] = shingle_set(texts[i].as_py(), size)
        return sets[i]

    # Five standard deviations of the estimate below the threshold.
    share = percent / 100
    least = share - 5 * (share * (1 - share) / N_HASHES + 0.5 ** BITS / N_HASHES) ** 0.5
    pairs = []
    for i in range(len(ids) - 1):
        near = estimates(signatures[i:], 0)
        pairs += [(-near[j], i, i + int(j)) for j in np.flatnonzero(near >= least) if j]
    for _, i, j in sorted(pairs):
        if find(i) != find(j):
            one, two = codes(i), codes(j)
            if 100 * min(len(one), len(two)) < percent * max(len(one), len(two)):
                continue
            common = len(np.intersect1d(one, two, assume_unique=True))
            if 100 * common >= percent * (len(one) + len(two) - common):
                root[find(i)] = find(j)
                links.append((ids[i], ids[j]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _dealt(texts: pa.Array, n_packs: pa.Array, size: int) -> pa.Array:
    """The shingle codes of each text, dealt into packs by value."""
    out = []
    for text, n in zip(texts, n_packs.to_pylist(), strict=True):
        codes = shingle_set(text.as_py(), size)
        packs = (codes % np.uint64(n)).astype(np.int64)
        out.append([{"pack": int(k), "codes": codes[packs == k].view(np.int64)} for k in np.unique(packs)])
    return pa.array(out, pa.list_(pa.struct([("pack", pa.int32()), ("codes", pa.list_(pa.int64()))])))


def _own(table: pa.Table) -> pa.Table:
    """How many codes of a pack each text has alone."""
    lists = table["codes"].combine_chunks()
    codes, owner = lists.flatten().to_numpy(), lists.value_parent_indices().to_numpy()
    _, first, count = np.unique(codes, return_index=True, return_counts=True)
    alone = np.bincount(owner[first[count == 1]], minlength=len(table))
    return pa.table({"id": table["id"], "own": pa.array(alone, pa.int64())})


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two texts are linked when ``100 * intersection >= percent * union`` of
    their sets of ``shingle`` words. ``component_id`` is the smallest id that
    links lead to. Texts without words are linked with nothing, as are rows
    without an id, whose component is null. Rows that share an id count as
    one document with several texts.
    """
    rows = rows_per_band(percent)

    def sketch(texts: pa.Array) -> pa.Array:
        sizes, digests, signatures, bands = [], [], [], []
        for text in texts:
            codes = shingle_set(text.as_py() or b"", shingle)
            sizes.append(len(codes))
            if not len(codes):
                digests.append(None), signatures.append(None), bands.append([])
                continue
            least = minima(codes)
            digests.append(xxhash.xxh3_128_digest(codes.tobytes()))
            signatures.append(signature(least))
            keys = np.zeros(N_HASHES // rows, np.uint64)
            for k in range(rows):
                keys = keys * np.uint64(POWER) + least[:len(keys) * rows].reshape(-1, rows)[:, k]
            bands.append((mixed(keys) + np.arange(len(keys), dtype=np.uint64)).view(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], names=["n_shingles", "digest", "signature", "bands"])

    docs = whole_texts(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    sketches = arrow_udf(sketch, "n_shingles long, digest binary, signature binary, bands array<long>")
    all_docs = stage(docs.select("id", sketches("text").alias("s")).select("id", "s.*"), "sketches")
    distinct = (all_docs.where("id is not null and digest is not null").groupBy("digest")
                .agg(F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("bands").alias("bands")))

    members = distinct.select("id", F.explode("bands").alias("band"))
    centres = members.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(members.join(centres, "band").where("id != centre").select("id", "centre"))
    # A sorted join at any size: the texts are moved once, whatever part of them has candidates.
    # Of rows that share an id every text meets every signature, its own included.
    chosen = all_docs.where("digest is not null").select("id", "n_shingles", "signature").distinct().join(groups, "id")
    texts = stage(docs.join(chosen.hint("merge"), "id"), "candidates")
    links = _confirmed(texts, shingle, percent)
    labels = connected_components(links)

    classes = (distinct.select("digest", "id").join(labels, "id", "left")
               .select("digest", F.coalesce("component", "id").alias("component_id")))
    return all_docs.join(classes, "digest", "left").select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def _confirmed(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links that connect all texts of each candidate group that are similar enough."""

    def linked(blocks: DataFrame) -> DataFrame:
        return blocks.select("component", "block", "id", "signature", "text").groupBy("component", "block").applyInArrow(
            lambda table: _link(table, shingle, percent), "a long, b long")

    sizes = texts.groupBy("component").count()
    small = texts.join(sizes.where(F.col("count") <= BLOCK), "component")
    links = linked(small.withColumn("block", F.lit(0)))
    large = texts.join(sizes.where(F.col("count") > BLOCK), "component").drop("count")
    if large.isEmpty():
        return links

    # Shingles that no other text of the group has can be in no intersection. To count them, the
    # shingles of a group are dealt by value into as many packs as it has blocks.
    packs = arrow_udf(lambda texts, n: _dealt(texts, n, shingle), "array<struct<pack: int, codes: array<long>>>")
    large = large.join(sizes.select("component", F.ceil(F.col("count") / BLOCK).cast("int").alias("n_packs")), "component")
    own = (large.select("component", "id", F.explode(packs("text", "n_packs")).alias("p")).select("component", "id", "p.*")
           .groupBy("component", "pack").applyInArrow(_own, "id long, own long").groupBy("id").agg(F.sum("own").alias("own")))
    large = (large.drop("n_packs").join(own, "id", "left").withColumn("own", F.coalesce("own", F.lit(0)))
             .where(100 * (F.col("n_shingles") - F.col("own")) >= percent * F.col("n_shingles")))
    n_blocks = large.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    large = stage(large.join(n_blocks, "component").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int")), "large_groups")

    typical = (large.withColumn("rank", F.row_number().over(
        Window.partitionBy("component").orderBy(F.col("own") / F.col("n_shingles"), "id"))).where(F.col("rank") <= TYPICAL)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).drop("rank"))
    first = stage(linked(large.unionByName(typical)), "block_links")

    # The bulk of a group is its largest connected part; the others are compared with everything.
    parts = large.select("component", "id").distinct().join(connected_components(first).withColumnRenamed("component", "part"), "id", "left")
    parts = parts.withColumn("part", F.coalesce("part", "id"))
    bulk = parts.groupBy("component", "part").count().groupBy("component").agg(F.max_by("part", F.struct("count", "part")).alias("part"))
    outside = large.join(parts.join(bulk, ["component", "part"], "left_anti").select("id"), "id", "left_semi")
    outside = stage(outside, "outside")
    n_outside = outside.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_outside"))
    every = F.explode(F.sequence(F.lit(0), F.col("n_outside") - 1))
    pairs = large.join(n_outside, "component").withColumn("with", every)
    others = (outside.join(n_outside, "component").withColumn("with", F.pmod(F.xxhash64("id"), F.col("n_outside")).cast("int"))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))))
    both = pairs.unionByName(others).withColumn("block", F.col("block") * F.col("n_outside") + F.col("with"))
    return links.union(first).union(linked(both))
