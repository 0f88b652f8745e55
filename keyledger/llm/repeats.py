"""Removing passages that occur earlier in the corpus.

A repeat is a run of words that also starts earlier: in a document of smaller
id, or further up in the same one.  The suffixes of all texts are split by a
phrase that each holds near its start into groups that fit in memory.  In a
group, the nodes of the suffix tree are named level by level, each depth from
the one of half the length, over the words themselves: suffixes below one node
``size`` words deep repeat each other.  Neighbouring ones form a maximal repeat.

The phrase is the one of smallest hash, so neighbouring suffixes mostly share
it and travel as one stretch of text.  Phrases found once in the corpus are
counted out, and a filter of fixed size remembers the others; a full filter
lets more suffixes through but never drops one.  A phrase that is very frequent
is lengthened to all ``size`` words, which splits its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.llm.staging import staged
from keyledger.llm.word_hashes import U64, Words, as_array, mix, run_hashes, split_rows, words_of

PHRASE = 8
REMEMBERED = 200_000


def _slide(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbours of ``x``."""
    out, done = x, 1
    while done < width:
        step = min(done, width - done)
        out, done = pick(out[:-step], out[step:]), done + step
    return out


def _anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every run of ``size`` words, the smallest phrase hash in
    it, and the hashes of all phrases that are some run's smallest."""
    _, at = words.windows(size)
    if not len(at):
        return at, np.empty(0, U64), np.empty(0, U64)
    phrases, width = run_hashes(words.hashes, PHRASE), size - PHRASE + 1
    least = _slide(phrases, width, np.minimum)
    valid = np.zeros(len(least), U64)
    valid[at] = least[at]
    edge = np.zeros(width - 1, U64)
    reach = _slide(np.concatenate([edge, valid, edge]), width, np.maximum)
    return at, least[at], phrases[reach == phrases]


def node_names(words: np.ndarray, depth: int) -> np.ndarray:
    """For every position of ``words`` (numbers) with ``depth`` words from it on,
    a number that it shares with the positions where the same words follow."""

    def join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n = min(len(a), len(b))
        return pd.factorize(a[:n] * (b.max(initial=0) + 1) + b[:n])[0]

    block, length, out, done = words.astype(np.int64), 1, None, 0
    while True:
        if depth & length:
            out = block if out is None else join(out, block[done:])
            done += length
        if done == depth:
            return out[:max(0, len(words) - depth + 1)]
        block, length = join(block, block[length:]), 2 * length


def _later_runs(doc: np.ndarray, start: np.ndarray, runs: np.ndarray, texts: pa.Array, size: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal repeats among stretches of text: ``doc``, ``start`` and ``runs``
    of the neighbouring runs that also start earlier."""
    words = pc.ascii_split_whitespace(texts)
    name = node_names(words.flatten().dictionary_encode().indices.to_numpy(), size)
    stretch = np.repeat(np.arange(len(doc)), runs)
    step = np.arange(len(stretch)) - np.repeat(np.cumsum(runs) - runs, runs)
    name = name[words.offsets.to_numpy()[stretch] + step]
    doc, start = doc[stretch], start[stretch] + step
    again = np.flatnonzero(np.bincount(name)[name] > 1)
    order = again[np.lexsort((start[again], doc[again], name[again]))]
    new = np.ones(len(order), bool)
    new[1:] = name[order[1:]] != name[order[:-1]]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.sort(order[(doc[order] != doc[first]) | (start[order] != start[first])])
    new = np.ones(len(later), bool)
    new[1:] = (later[1:] != later[:-1] + 1) | (stretch[later[1:]] != stretch[later[:-1]])
    at = np.flatnonzero(new)
    return doc[later[at]], start[later[at]], np.diff(np.append(at, len(later)))


def _common_phrases(often: DataFrame, filter_bits: int, group_rows: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The filter of repeated phrases, the sorted hashes of the very frequent
    ones (100,000 at most) and the occurrences of all."""
    slot = F.shiftrightunsigned("h", 64 - filter_bits)
    bits = (often.select(F.shiftright(slot, 6).alias("word"), (slot % 64).cast("int").alias("bit"))
            .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow())
    table = np.zeros(1 << (filter_bits - 6), np.int64)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    total = often.agg(F.sum("n")).first()[0] or 0
    common = often.where(F.col("n") > max(group_rows // 20, total // 100_000)).select("h").toArrow()["h"]
    return table.view(U64), np.sort(common.to_numpy().view(U64)), total


def maximal_repeats(docs: DataFrame, size: int = 20, filter_bits: int = 26, group_rows: int = 100_000) -> DataFrame:
    """``doc_id``, ``start`` (word number from 0) and ``runs``: so many runs of
    ``size`` words, from ``start`` on, also start earlier.

    Every such run is in one row.  ``group_rows`` is the number of stretches
    that a task compares.  Rows without an id or text take no part."""
    texts = docs.where("text is not null and doc_id is not null").select("doc_id", "text")

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = as_array(batch.column(0))
            for lo, hi in split_rows(column):
                found, n = np.unique(_anchors(words_of(column, lo, hi), size)[2], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["h", "n"])

    often = staged(texts.select("text").mapInArrow(phrases, "h long, n long")
                   .groupBy("h").agg(F.sum("n").alias("n")).where("n > 1"), "repeated-phrases")
    *known, total = _common_phrases(often, filter_bits, group_rows)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, common = shared.value
        places: dict[bytes, tuple[int, int]] = {}
        for batch in batches:
            column, ids = as_array(batch.column(1)), batch.column(0).to_numpy()
            for lo, hi in split_rows(column):
                words = words_of(column, lo, hi)
                at, key, _ = _anchors(words, size)
                slot = key >> U64(64 - filter_bits)
                known = seen[(slot >> U64(6)).astype(np.int64)] >> (slot & U64(63)) & U64(1) == 1
                at, key = at[known], key[known]
                if not len(at):
                    continue
                key = np.where(np.isin(key, common), run_hashes(words.hashes, size)[at], key)
                new = np.ones(len(at), bool)
                new[1:] = (at[1:] != at[:-1] + 1) | (key[1:] != key[:-1])
                first = np.flatnonzero(new)
                runs = np.diff(np.append(first, len(at)))
                at, key = at[first], key[first]
                row = words.row_of_word()[at]
                doc, start = ids[lo:hi][row], at - words.first[row]
                data = words.data.tobytes()
                parts = [data[a:b] for a, b in zip(words.start[at].tolist(), words.end[at + runs + size - 2].tolist())]
                # A stretch that this task has met further up is a repeat already
                # and needs no comparison, so a common passage leaves a task once.
                if len(places) > REMEMBERED:
                    places.clear()
                for k, place in enumerate(zip(doc.tolist(), start.tolist())):
                    if place > places.setdefault(parts[k], place):
                        parts[k] = None
                    else:
                        places[parts[k]] = place
                text = pa.array(parts, pa.string())
                key = np.where(text.is_null().to_numpy(zero_copy_only=False), mix(doc.astype(U64)), key)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(doc), pa.array(start.astype(np.int32)),
                     pa.array(runs.astype(np.int32)), text], ["key", "doc_id", "start", "runs", "text"])

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, compared = ["doc_id", "start", "runs"], []
        for batch in batches:
            repeated = batch.column("text").is_null()
            yield batch.filter(repeated).select(names)
            compared.append(batch.filter(pc.invert(repeated)))
        if compared:
            rows = pa.Table.from_batches(compared).combine_chunks()
            found = _later_runs(*(rows[n].to_numpy() for n in names), as_array(rows["text"]), size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.astype(t)) for x, t in zip(found, (np.int64, np.int32, np.int32))], names)

    return (texts.mapInArrow(stretches, "key long, doc_id long, start int, runs int, text string")
            .repartition(max(1, -(-total // group_rows)), "key")
            .mapInArrow(subtrees, "doc_id long, start int, runs int"))


def without_repeats(docs: DataFrame, size: int = 20, **options) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words that stay,
    joined by one space) for every row of ``docs``.

    Each word covered by a run that starts earlier is removed; runs are judged
    on the input.  A null or empty text has no words, and a text without an id
    stays whole.  Ids should be unique: rows that share one are told apart by
    word number only, so repeated rows lose nothing to each other.  Other
    columns are ignored."""
    found = maximal_repeats(docs, size, **options).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("runs").alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, rows = as_array(batch.column(1)), []
            for k in range(len(column)):
                words = words_of(column, k, k + 1)
                n, starts = len(words.hashes), batch.column(2)[k].values
                text = column[k].as_py().encode()
                if starts is None:
                    kept, left = b" ".join(text.split()) if n else b"", n
                else:
                    cover = np.zeros(n + size, np.int64)
                    at = starts.to_numpy()
                    np.add.at(cover, at, 1)
                    np.add.at(cover, at + batch.column(3)[k].values.to_numpy() + size - 1, -1)
                    stay = np.flatnonzero(np.cumsum(cover)[:n] == 0)
                    kept = b" ".join([text[a:b] for a, b in zip(words.start[stay], words.end[stay])])
                    left = len(stay)
                rows.append((n, n - left, kept.decode()))
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.string()]))],
                ["doc_id", "n_words", "n_removed", "kept"])

    return (docs.select("doc_id", "text").join(found, "doc_id", "left").select("doc_id", "text", "starts", "runs")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))
