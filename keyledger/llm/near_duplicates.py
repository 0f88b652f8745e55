"""Near-duplicate documents by weighted MinHash of their word shingles.

A document is the multiset of its runs of five words.  Its signature comes from
Poisson processes, one for each shingle and dyadic range of weight
(BagMinHash): points arrive in time, each with a weight level and a register,
and a register keeps the first point whose level the document's count reaches.
Two signatures agree in a register with a probability equal to the weighted
Jaccard similarity.  Documents that agree in a band of registers are compared
by their true multisets.

Documents with equal multisets are one class from the start.  Among the others
a band's members are compared with one centre, not with each other: the member
that meets the most documents over all bands, which for edited copies is their
original.  Members that end up in one component need no further comparison, and
what is left between components is compared in full, so no link that would join
two groups is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.llm.blocks import block_pairs, compared_here
from keyledger.llm.components import connected_components
from keyledger.llm.staging import staged
from keyledger.llm.word_hashes import SLICE_BYTES, U64, as_array, mix, split_rows, words_of

_STREAM = U64(0x9E3779B97F4A7C15)
_LEVEL = U64(0xC2B2AE3D27D4EB4F)


def shingles(column: pa.Array, lo: int, hi: int, size: int) -> tuple[np.ndarray, ...]:
    """Distinct shingles of rows ``lo:hi``: row (from 0), hash and count, in
    that order.  A text of fewer than ``size`` words has one, all its words."""
    words = words_of(column, lo, hi)
    h, at = words.windows(size)
    row = words.row_of_word()[at]
    short = np.flatnonzero(np.diff(words.first) < size)
    if len(short):
        whole = [mix(np.array([_short_hash(words.hashes[words.first[r]:words.first[r + 1]])], U64))
                 for r in short]
        h, row = np.concatenate([h, *whole]), np.concatenate([row, short])
    order = np.lexsort((h, row))
    h, row = h[order], row[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    return row[first], h[first], np.diff(np.append(first, len(h)))


def _short_hash(words: np.ndarray) -> int:
    out = 1
    for w in words.tolist():
        out = (out * 0x100000001B3 + w) & 0xFFFFFFFFFFFFFFFF
    return out


def bag_signatures(row: np.ndarray, item: np.ndarray, weight: np.ndarray, rows: int,
                   registers: int) -> np.ndarray:
    """Weighted MinHash signatures (``rows`` x ``registers``, arrival times) of
    the bags given as row, item hash and whole-number weight.

    Points later than a horizon cannot fill a register once all are full, so
    only points up to a guess of it are drawn; rows with a register still
    empty are drawn again with a later horizon.  The result doesn't depend on
    the guess."""
    out = np.full((rows, registers), np.inf)
    total = np.bincount(row, weight, rows)
    # An item of weight w reaches into the dyadic ranges [0,1), [1,2), [2,4) ...
    ranges = np.ceil(np.log2(weight)).astype(np.int64) + 1
    unit = np.repeat(np.arange(len(row)), ranges)
    level = np.arange(len(unit)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    start = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.maximum(start, 1)
    seed = mix(item[unit] + level.astype(U64) * _LEVEL)
    points, todo = registers * (np.log(registers) + 4), total > 0
    while todo.any():
        horizon = np.divide(points, total, out=np.zeros(rows), where=total > 0)
        mine = np.flatnonzero(todo[row[unit]])
        expected = horizon[row[unit[mine]]] * width[mine]
        size = np.ceil(np.log2(expected + 3 * np.sqrt(expected) + 1)).astype(np.int64)
        for k in np.unique(size):
            _draw(out, mine[size == k], 1 << int(k), unit, seed, start, width, row, weight, horizon)
        todo &= ~np.isfinite(out).all(1)
        out[todo] = np.inf
        points *= 2
    return out


def _draw(out: np.ndarray, active: np.ndarray, block: int, unit: np.ndarray, seed: np.ndarray,
          start: np.ndarray, width: np.ndarray, row: np.ndarray, weight: np.ndarray,
          horizon: np.ndarray) -> None:
    """Run the processes ``active`` to the horizon, ``block`` points at a time."""
    registers = out.shape[1]
    flat = out.reshape(-1)
    step = max(1, (1 << 18) // block)
    for lo in range(0, len(active), step):
        who, clock, done = active[lo:lo + step], None, 0
        clock = np.zeros(len(who))
        while len(who):
            n = np.arange(done, done + block, dtype=U64) * _STREAM
            bits = mix(seed[who][:, None] + n)
            gap = -np.log(((bits >> U64(11)).astype(float) + 0.5) * 2.0 ** -53)
            time = clock[:, None] + np.cumsum(gap, 1) / width[who][:, None]
            doc = row[unit[who]]
            i, j = np.nonzero(time <= horizon[doc][:, None])
            more = mix(bits[i, j] + _LEVEL)
            at = start[who[i]] + ((more >> U64(40)).astype(np.int64) * width[who[i]] >> 24)
            real = at < weight[unit[who[i]]]
            register = ((more & U64(0xFFFFFFFF)).astype(np.int64) * registers >> 32)
            np.minimum.at(flat, (doc[i] * registers + register)[real], time[i, j][real])
            alive = time[:, -1] <= horizon[doc]
            who, clock, done = who[alive], time[alive, -1], done + block


def signatures(docs: DataFrame, size: int = 5, bands: int = 25, rows: int = 5) -> DataFrame:
    """``doc_id``, ``bag`` (two fingerprints of the whole multiset) and
    ``bands`` (a hash per band) of every row with a text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = as_array(batch.column(1))
            for lo, hi in split_rows(column, SLICE_BYTES):
                n = hi - lo
                row, item, count = shingles(column, lo, hi, size)
                times = bag_signatures(row, item, count, n, bands * rows).view(U64)
                keys = np.zeros((n, bands), U64)
                for k in range(rows):
                    keys = mix(keys + times[:, k::rows] + U64(k + 1))
                keys = mix(keys + np.arange(bands, dtype=U64))
                first = np.searchsorted(row, np.arange(n))
                bag = [np.add.reduceat(mix(item ^ salt) * mix(count.astype(U64)), first)
                       for salt in (U64(1), _LEVEL)]
                bag = np.stack(bag, 1).view(np.int64)
                lists = [pa.ListArray.from_arrays(
                    pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)),
                    pa.array(x.reshape(-1))) for x in (bag, keys.view(np.int64))]
                yield pa.RecordBatch.from_arrays([batch.column(0)[lo:hi], *lists],
                                                 ["doc_id", "bag", "bands"])

    return docs.where("text is not null").select("doc_id", "text").mapInArrow(
        sign, "doc_id long, bag array<long>, bands array<long>")


def texts_of(ids: DataFrame, docs: DataFrame, filter_bits: int = 25) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in ``ids`` (one column) and of a
    few others, so that a join moves hardly any text that it doesn't need.

    A table of ``2 ** filter_bits`` bits, broadcast as half a million rows at
    most, marks the ids.  More ids than bits let more texts through, but none
    is missed."""

    def slot(column: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(column), 64 - filter_bits)

    marks = ids.toDF("id").select(F.shiftright(slot("id"), 6).alias("word"), (slot("id") % 64).cast("int").alias("bit"))
    marks = marks.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("marks"))
    texts = docs.where("text is not null").select("doc_id", "text", F.shiftright(slot("doc_id"), 6).alias("word"))
    marked = F.expr("getbit(marks, bit)")
    return (texts.join(F.broadcast(marks), "word").withColumn("bit", (slot("doc_id") % 64).cast("int"))
            .where(marked == 1).select("doc_id", "text"))


def similar_pairs(pairs: DataFrame, docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts' shingle multisets overlap enough:
    shared count over joint count is ``threshold`` or more."""

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = as_array(batch.column(2)), as_array(batch.column(3))
            for lo, hi in split_rows(left, SLICE_BYTES):
                a, b = shingles(left, lo, hi, size), shingles(right, lo, hi, size)
                row, item = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
                count = np.concatenate([a[2], b[2]])
                order = np.lexsort((item, row))
                row, item, count = row[order], item[order], count[order]
                same = np.flatnonzero((row[1:] == row[:-1]) & (item[1:] == item[:-1]))
                shared = np.bincount(row[same], np.minimum(count[same], count[same + 1]), hi - lo)
                joint = np.bincount(row, count, hi - lo) - shared
                good = pa.array(shared >= threshold * joint - 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k)[lo:hi].filter(good) for k in (0, 1)], ["a", "b"])

    pairs = staged(pairs, "pairs")  # its size then decides how the texts are joined
    left = texts_of(pairs.select("a"), docs).toDF("a", "text_a")
    right = texts_of(pairs.select("b"), docs).toDF("b", "text_b")
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(overlap, "a long, b long"))


def _shared_columns(row: np.ndarray, item: np.ndarray, count: np.ndarray, rows: int
                    ) -> Iterator[np.ndarray]:
    """Incidence matrices of the shingles that two rows or more have, a bounded
    number of columns at a time.  The n-th copy of a shingle is a column of its
    own, so that products add up to the smaller count."""
    copy = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    row, item = np.repeat(row, count), mix(np.repeat(item, count) + copy.astype(U64) * _STREAM)
    _, column, n = np.unique(item, return_inverse=True, return_counts=True)
    number = np.cumsum(n > 1) - 1
    common = n[column] > 1
    row, column = row[common], number[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [lo, lo + 4096]))
        out = np.zeros((rows, 4096), np.float32)
        out[row[part], column[part] - lo] = 1
        yield out


def similar_in_blocks(members: DataFrame, docs: DataFrame, size: int, threshold: float,
                      block_rows: int) -> DataFrame:
    """Links ``a``, ``b`` that join different components among the members
    (``rep``, ``key``, ``component``) of each key, all compared with each other.

    A task counts the shingles that two blocks of texts share by multiplying
    their incidence matrices, and returns one link for each pair of components
    it joins, so no pair of documents ever becomes a row."""

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        row, item, count = shingles(pa.array(rows["text"], pa.string()), 0, len(rows), size)
        total = np.bincount(row, count, len(rows))
        shared = np.zeros((len(rows), len(rows)), np.float32)
        for columns in _shared_columns(row, item, count, len(rows)):
            shared += columns @ columns.T
        component = rows["component"].to_numpy()
        linked = shared >= threshold * (total[:, None] + total[None, :] - shared) - 1e-6
        linked &= compared_here(rows["block"].to_numpy(), int(key[1]), int(key[2]))
        i, j = np.nonzero(np.triu(linked & (component[:, None] != component[None, :])))
        joined = np.sort(np.stack([component[i], component[j]], 1), 1)
        first = np.unique(joined, axis=0, return_index=True)[1]
        rep = rows["rep"].to_numpy()
        return pd.DataFrame({"a": rep[i[first]], "b": rep[j[first]]})

    text = texts_of(members.select("rep"), docs).withColumnRenamed("doc_id", "rep")
    blocks = block_pairs(members.join(text, "rep"), "key", "rep", block_rows)
    return blocks.groupBy("key", "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, size: int = 5, bands: int = 25,
                          rows: int = 5, pair_members: int = 16, block_rows: int = 512) -> DataFrame:
    """``doc_id``, ``group_id`` (the group's smallest doc_id) and ``kept``
    (whether the document is that one) for every row of ``docs``.

    Groups are the components of all links of similarity ``threshold`` or more.
    With the default bands a link at 0.8 is met with a probability over
    0.9999.  After the comparison with centres, bands of up to
    ``pair_members`` compare their remaining pairs one by one, larger ones in
    blocks of ``block_rows``.  A null text is a group of its own; texts without
    words are equal to each other.  Rows sharing a doc_id are one document.  An
    empty table gives no rows."""
    signed = staged(signatures(docs, size, bands, rows), "signatures")
    classes = staged(signed.groupBy("bag").agg(F.min("doc_id").alias("rep"),
                                               F.first("bands").alias("bands")), "classes")
    keyed = classes.select("rep", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = staged(keyed.join(shared, "key"), "band-members")

    company = members.groupBy("rep").agg(F.sum("size").alias("met"))
    centre = members.join(company, "rep").groupBy("key").agg(
        F.max(F.struct("met", "rep")).alias("c")).select("key", F.col("c.rep").alias("b"))
    stars = members.join(centre, "key").where("rep != b")
    links = staged(similar_pairs(_pairs(stars), docs, size, threshold), "links")
    labels = staged(connected_components(links), "labels")

    placed = staged(members.join(labels, F.col("rep") == F.col("id"), "left").select(
        "rep", "key", "size", F.coalesce("component", "rep").alias("component")), "placed")
    divided = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    apart = staged(placed.join(divided.where("x < y").select("key"), "key"), "apart")
    few = apart.where(F.col("size") <= pair_members)
    other = few.select("key", F.col("rep").alias("b"), F.col("component").alias("cb"))
    more = similar_pairs(_pairs(few.join(other, "key").where("rep < b and component != cb")),
                         docs, size, threshold)
    many = apart.where(F.col("size") > pair_members)
    more = staged(more.unionAll(similar_in_blocks(many, docs, size, threshold, block_rows)), "links")
    labels = staged(connected_components(links.unionAll(more)), "labels")

    groups = classes.join(labels, F.col("rep") == F.col("id"), "left").select(
        "bag", F.coalesce("component", "rep").alias("group_id"))
    found = signed.select("doc_id", "bag").join(groups, "bag").groupBy("doc_id").agg(
        F.min("group_id").alias("group_id"))
    every = docs.select("doc_id").distinct().join(found, "doc_id", "left")
    group = F.coalesce("group_id", "doc_id")
    return every.select("doc_id", group.alias("group_id"), (group == F.col("doc_id")).alias("kept"))


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("rep", "b").alias("a"), F.greatest("rep", "b").alias("b")).distinct()
