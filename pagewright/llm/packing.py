"""Packing documents into training sequences of a fixed length.

Only documents longer than a sequence are cut. The other pieces are packed by
a grouping genetic algorithm: a packing is a set of bins, crossover injects
whole well-filled bins of one parent into the other, bins that now hold a
piece twice are dissolved, and the displaced pieces go where they fit best.
Pieces are dealt at random into lots of bounded size; several islands evolve
each lot, and their best packings migrate to the next island between epochs.
A lot whose packing reaches the lower bound (total length over capacity,
rounded up) is done. The emptiest bins of all lots are then dealt into fewer
lots and packed again, until a single lot is left, so partly filled bins do not
add up with the number of lots.
"""

from __future__ import annotations

import zlib
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pagewright.llm.staging import stage, whole_texts
from pagewright.llm.tokens import byte_encoder

#: Pieces of a lot on average, islands per lot, epochs between migrations.
LOT, ISLANDS, EPOCHS = 4000, 2, 2
POPULATION, OFFSPRING = 4, 12
#: Pieces in the emptiest bins of a lot that are packed again with those of other lots.
REPACKED = 100

Packing = list[list[int]]


def fit_best(lengths: list[int], items: list[int], bins: Packing, capacity: int) -> Packing:
    """Add items, longest first, each to the fullest bin that still has room."""
    gaps: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    open_gaps = 0  # bit g is set while some bin has a gap of g
    for content in bins:
        gap = capacity - sum(lengths[i] for i in content)
        gaps[gap].append(content)
        open_gaps |= 1 << gap
    for item in sorted(items, key=lambda i: -lengths[i]):
        length = lengths[item]
        fitting = open_gaps >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            content = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps ^= 1 << gap
        else:
            gap, content = capacity, []
            bins.append(content)
        content.append(item)
        gaps[gap - length].append(content)
        open_gaps |= 1 << (gap - length)
    return bins


def fitness(lengths: list[int], bins: Packing, capacity: int) -> tuple[int, int]:
    """Fewer bins first, then unevenly filled ones, which leave room for later moves."""
    return -len(bins), sum(sum(lengths[i] for i in content) ** 2 for content in bins)


def cross(lengths: list[int], mother: Packing, father: Packing, capacity: int, rng: Random) -> Packing:
    """A child of ``mother`` with some of ``father``'s fullest bins."""
    ranked = sorted(father, key=lambda content: -sum(lengths[i] for i in content))
    injected = [content for content in ranked[:max(1, len(ranked) // 2)] if rng.random() < 0.5]
    taken = {i for content in injected for i in content}
    bins, displaced = [list(content) for content in injected], []
    for content in mother:
        if taken.isdisjoint(content):
            bins.append(list(content))
        else:
            displaced += [i for i in content if i not in taken]
    # Dissolve a few of the emptiest bins as well, so their pieces can fill gaps.
    bins.sort(key=lambda content: -sum(lengths[i] for i in content))
    for _ in range(min(len(bins) - 1, 1 + len(bins) // 50)):
        displaced += bins.pop()
    return fit_best(lengths, displaced, bins, capacity)


def evolve(lengths: list[int], elites: list[Packing], capacity: int, rng: Random) -> Packing:
    """The best packing found from the given elites and new random ones."""
    bound = -(-sum(lengths) // capacity)
    population = list(elites)
    if len(population) < 2:
        population.append(fit_best(lengths, list(range(len(lengths))), [], capacity))
    score = lambda bins: fitness(lengths, bins, capacity)
    best = max(population, key=score)
    while len(best) > bound and len(population) < POPULATION:
        some = [i for i in range(len(lengths)) if rng.random() < 0.5]
        rest = set(range(len(lengths))).difference(some)
        population.append(fit_best(lengths, list(rest), fit_best(lengths, some, [], capacity), capacity))
        best = max(best, population[-1], key=score)
    for _ in range(OFFSPRING):
        if len(best) <= bound:
            break
        child = cross(lengths, *rng.sample(population, 2), capacity, rng)
        population.remove(min(population, key=score))
        population.append(child)
        best = max(best, child, key=score)
    return best


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
               id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    With ``with_ids`` also ``ids``, as little-endian unsigned 32-bit integers.

    A document is its ids followed by ``end_id`` (a null or empty text is
    ``end_id`` alone). One longer than ``capacity`` is cut into pieces of that
    length, of which the first may be shorter. One set of rows per document row.
    """
    end = end_id.to_bytes(4, "little")

    def cut(texts: pa.Array) -> pa.Array:
        encoder, out = byte_encoder(tokenizer), []
        for text in texts:
            ids = encoder.encode(text.as_py()) + end
            n = len(ids) // 4
            first = n - (n - 1) // capacity * capacity
            starts = [0, *range(first, n, capacity)]
            out.append([{"piece": k, "start": s, "length": e - s, "ids_crc32": zlib.crc32(ids[4 * s:4 * e]), "ids": ids[4 * s:4 * e]}
                        for k, (s, e) in enumerate(zip(starts, [*starts[1:], n]))])
        columns = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())]
        return pa.array(out, pa.list_(pa.struct(columns if with_ids else columns[:-1])))

    ids_column = ", ids: binary" if with_ids else ""
    pieces = arrow_udf(cut, f"array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint{ids_column}>>")
    return whole_texts(docs).select(F.col(id_col).alias("doc_id"), F.explode(pieces(F.col(text_col))).alias("p")).select("doc_id", "p.*")


def pack_pieces(pieces: DataFrame, capacity: int = 1024, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece (lengths from 1 to ``capacity``).

    Pieces of one sequence lie side by side from offset 0. All rows and other
    columns stay; columns with the two new names are replaced.
    """
    # Written once: the row numbers must not change when a task is repeated.
    rows = stage(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "pieces")
    short = rows.where(F.col(length_col) < capacity)
    n_lots = -(-short.count() // LOT) or 1
    item = F.struct("_row", F.col(length_col).cast("int").alias("length"))
    lots = (short.groupBy(F.pmod(F.xxhash64("_row"), F.lit(n_lots)).alias("lot")).agg(F.sort_array(F.collect_list(item)).alias("items"))
            .withColumn("elites", F.lit(None).cast("array<array<array<int>>>")))
    bins = _packed(lots, capacity)
    settled = []
    while n_lots > 1:
        bins = stage(bins, "bins")
        by_fill = Window.partitionBy("lot").orderBy(_filled("bin"), F.col("bin")[0]["_row"])
        ranked = bins.withColumn("before", F.sum(F.size("bin")).over(by_fill) - F.size("bin"))
        settled.append(ranked.where(F.col("before") >= REPACKED).select("lot", "bin"))
        emptiest = ranked.where(F.col("before") < REPACKED)
        n_lots = min(n_lots - 1, -(-emptiest.agg(F.sum(F.size("bin"))).first()[0] // LOT))
        bins = _packed(_dealt_again(emptiest, n_lots), capacity)
    for some in settled:
        bins = bins.unionByName(some)
    placed = (bins.select(F.col("bin")[0]["_row"].alias("sequence_id"), "bin", F.posexplode("bin").alias("at", "item"))
              .select(F.col("item._row").alias("_row"), "sequence_id", _filled(F.slice("bin", 1, F.col("at"))).cast("long").alias("offset")))
    full = rows.where(F.col(length_col) >= capacity).withColumns({"sequence_id": F.col("_row"), "offset": F.lit(0).cast("long")})
    return short.join(placed, "_row").unionByName(full).drop("_row")


def _filled(items: Column | str) -> Column:
    """Total length of an array of items."""
    return F.aggregate(items, F.lit(0), lambda total, item: total + item["length"])


def _dealt_again(bins: DataFrame, n_lots: int) -> DataFrame:
    """Lots of whole bins, with these bins as the packing to go on from."""
    lots = (bins.groupBy(F.pmod(F.xxhash64(F.col("bin")[0]["_row"]), F.lit(n_lots)).alias("lot"))
            .agg(F.sort_array(F.collect_list("bin")).alias("bins")))
    # Items are numbered through all bins of the lot; each bin starts where the one before it ended.
    starts = F.aggregate("bins", F.array(F.lit(0)), lambda ends, b: F.concat(ends, F.array(F.element_at(ends, -1) + F.size(b))))
    numbers = F.transform("bins", lambda b, k: F.sequence(F.col("starts")[k], F.col("starts")[k] + F.size(b) - 1))
    return lots.withColumn("starts", starts).select("lot", F.flatten("bins").alias("items"), F.array(numbers).alias("elites"))


def _packed(lots: DataFrame, capacity: int) -> DataFrame:
    """``lot, bin`` of the best packing of each lot, a bin being an array of its items."""

    def improve(lots: pa.Array, islands: pa.Array, lengths: pa.Array, elites: pa.Array) -> pa.Array:
        kind, out = pa.struct([("n", pa.int32()), ("bins", pa.list_(pa.list_(pa.int32())))]), []
        for row in range(len(lots)):  # one lot at a time as Python lists
            lot, island, some, given = (column[row].as_py() for column in (lots, islands, lengths, elites))
            best = evolve(some, given or [], capacity, Random(lot * ISLANDS + island))
            out.append(pa.array([{"n": len(best), "bins": best}], kind))
        return pa.concat_arrays(out) if out else pa.array([], kind)

    evolved = arrow_udf(improve, "n int, bins array<array<int>>")
    islands = F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island")
    state = lots.select("lot", "items", islands, "elites")
    for epoch in range(EPOCHS):
        state = state.repartition("lot", "island").select(
            "lot", "items", "island", evolved("lot", "island", F.col("items.length"), "elites").alias("best"))
        if epoch < EPOCHS - 1:
            # Each island goes on from its own best packing and that of the island before it.
            state = (state.groupBy("lot").agg(F.first("items").alias("items"),
                                              F.array_sort(F.collect_list(F.struct("island", "best"))).alias("all"))
                     .select("lot", "items", "all", islands)
                     .select("lot", "items", "island", F.array(
                         F.col("all")[F.col("island")]["best"]["bins"],
                         F.col("all")[F.pmod(F.col("island") - 1, F.lit(ISLANDS))]["best"]["bins"]).alias("elites")))
    best = state.groupBy("lot").agg(F.min_by(F.struct("items", "best"), F.struct("best.n", "island")).alias("b"))
    # Items take their places before the bins become rows, so no row carries all items of its lot.
    bins = F.transform("b.best.bins", lambda b: F.transform(b, lambda i: F.col("b.items")[i]))
    return best.select("lot", F.explode(bins).alias("bin"))
