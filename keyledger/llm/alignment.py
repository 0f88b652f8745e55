"""Aligning the tokens of two tokenizers over the same text.

Each text is encoded by a byte-level BPE (side A) and by a SentencePiece model
(side B).  Tokens become byte ranges.  An as-of merge, keyed by document, finds
for each token's start the other side's token that covers it; both directions
together give all overlaps.  Overlaps that end at the same byte close a group:
the smallest stretches of text that both sides cut alike.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.llm.packing import default_ranks_file, encoding
from keyledger.llm.staging import staged
from keyledger.llm.word_hashes import as_array, split_rows

ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
DIGEST = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")
_IDS = pa.list_(pa.int32())


def default_pieces_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=2)
def piece_model(path: str):
    """A SentencePiece model and the bytes that each of its ids stands for."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    table = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
             else model.id_to_piece(i).replace("▁", " ").encode() for i in range(len(model))]
    return model, table


@lru_cache(maxsize=2)
def rank_bytes(path: str) -> list[bytes]:
    """The bytes of every id of a rank file."""
    e = encoding(path)
    return [e.decode_single_token_bytes(i) for i in range(e.n_vocab)]


@dataclass
class Side:
    """One tokenizer's tokens of consecutive rows: ids, byte ranges counted over
    all rows, the row of each token, and the row limits."""

    ids: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, ids: list[list[int]], widths: np.ndarray) -> Side:
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for row in ids for i in row), np.int32, int(counts.sum()))
        end = np.cumsum(widths[flat])
        return cls(flat, end - widths[flat], end, np.repeat(np.arange(len(ids)), counts),
                   np.concatenate([[0], np.cumsum(counts)]))


def overlaps(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers of all pairs (A, B) whose byte ranges share a byte."""
    def covering(x: Side, y: Side) -> np.ndarray:
        left = pd.DataFrame({"start": x.start, "row": x.row})
        right = pd.DataFrame({"start": y.start, "row": y.row, "token": np.arange(len(y.ids))})
        return pd.merge_asof(left, right, on="start", by="row")["token"].to_numpy(np.int64)

    if not len(a.ids):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    in_b, in_a = covering(a, b), covering(b, a)
    new = a.start[in_a] != b.start  # equal starts are found from both sides
    return (np.concatenate([np.arange(len(a.ids)), in_a[new]]),
            np.concatenate([in_b, np.flatnonzero(new)]))


def aligned_tokens(docs: DataFrame, ranks_file: str | None = None,
                   pieces_file: str | None = None) -> DataFrame:
    """Token ids of both sides for every row of ``docs`` (``doc_id``, ``text``)
    and, for each group, its number of A and of B tokens.

    Side A encodes a space and the text, side B the text, before which it puts
    a space itself.  Strings of special tokens are ordinary text.  A text that
    is null or empty, or that a side can't give back byte by byte, has no
    tokens: four empty arrays.  Repeated rows and null ids are kept, other
    columns are ignored, an empty table gives no row."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = ranks_file or default_ranks_file()
        a_model, a_bytes = encoding(ranks), rank_bytes(ranks)
        b_model, b_bytes = piece_model(pieces_file or default_pieces_file())
        a_widths, b_widths = (np.fromiter(map(len, t), np.int64, len(t)) for t in (a_bytes, b_bytes))
        for batch in batches:
            column = as_array(batch.column(1))
            for lo, hi in split_rows(column, max_bytes=1 << 18):
                texts = column.slice(lo, hi - lo).to_pylist()
                a_ids = [a_model.encode_ordinary(" " + t) if t else [] for t in texts]
                b_ids = b_model.encode(texts, num_threads=1)
                for k, text in enumerate(texts):
                    whole = b" " + text.encode()
                    if not text or any(b"".join([table[i] for i in ids[k]]) != whole
                                       for ids, table in ((a_ids, a_bytes), (b_ids, b_bytes))):
                        a_ids[k], b_ids[k] = [], []
                a, b = Side.of(a_ids, a_widths), Side.of(b_ids, b_widths)
                i, j = overlaps(a, b)
                close = a.end[i] == b.end[j]
                i, j = np.sort(i[close]), np.sort(j[close])
                groups = np.searchsorted(i, a.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo),
                     *(pa.ListArray.from_arrays(limits.astype(np.int32), pa.array(v.astype(np.int32)))
                       # Every token is in a group, so groups follow each other.
                       for limits, v in ((a.first, a.ids), (b.first, b.ids), (groups, np.diff(i, prepend=-1)),
                                         (groups, np.diff(j, prepend=-1))))],
                    ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a column of lists without nulls, and the row limits in them."""
    limits = column.offsets.to_numpy().astype(np.int64)
    return column.values.to_numpy()[limits[0]:limits[-1]], limits - limits[0]


def _slices(batches: Iterator[pa.RecordBatch], tokens: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``tokens`` tokens, a row at least."""
    for batch in batches:
        at = batch.column("a_ids").offsets.to_numpy()
        lo = 0
        while lo < len(batch):
            hi = max(lo + 1, int(np.searchsorted(at, at[lo] + tokens, side="right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The linked ids (``a << 32 | b``) of a batch of aligned rows, and the row
    limits: at each group's end one token of either side ends."""
    (a, _), (b, _), (i, limits), (j, _) = (_lists(batch.column(c)) for c in ("a_ids", "b_ids", "a_sizes", "b_sizes"))
    return a[np.cumsum(i) - 1].astype(np.int64) << 32 | b[np.cumsum(j) - 1], limits


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``n`` for every pair of ids whose tokens end together
    somewhere in ``aligned``.

    Of two tokens that end together one is the tail of the other, so the table
    has at most as many rows as the entries of both vocabularies have bytes,
    whatever the size of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            pair, n = np.unique(_links(batch)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    return (aligned.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
            .select(F.shiftright("pair", 32).cast("int").alias("a"),
                    F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "n"))


class GroupText:
    """Writes groups as ``a1,a2|b1;a3|b2``: each id with what follows it."""

    def __init__(self) -> None:
        self.written: dict[str, np.ndarray] = {after: np.empty(0, object) for after in ",|;"}

    def ids(self, ids: np.ndarray, after: str) -> np.ndarray:
        if len(ids) and ids.max() >= len(self.written[after]):
            self.written[after] = np.array([f"{i}{after}" for i in range(2 * int(ids.max()) + 2)], object)
        return self.written[after][ids]

    def __call__(self, a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
        a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
        parts = np.empty(len(a) + len(b), object)
        # A token comes after its own side's earlier ones and the other side's
        # tokens of the groups before (for B: of its own group too).
        a_at = np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)
        b_at = np.arange(len(b)) + np.repeat(a_ends, b_sizes)
        parts[a_at], parts[b_at] = self.ids(a, ","), self.ids(b, ",")
        parts[a_at[a_ends - 1]] = self.ids(a[a_ends - 1], "|")
        parts[b_at[b_ends - 1]] = self.ids(b[b_ends - 1], ";")
        return "".join(parts.tolist())[:-1]


def alignment_digests(aligned: DataFrame) -> DataFrame:
    """Per row of ``aligned`` (a table read from files): the numbers of tokens,
    groups and links, how many links are their B id's most frequent ones, the
    sum of the links' counts over the corpus, and a hash of the groups."""
    import hashlib

    rows = link_counts(aligned).toArrow()  # bounded by the vocabularies
    pair = rows["a"].to_numpy().astype(np.int64) << 32 | rows["b"].to_numpy()
    order = np.argsort(pair)
    pair, n, b = pair[order], rows["n"].to_numpy()[order], rows["b"].to_numpy()[order]
    most = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b, n)
    table = aligned.sparkSession.sparkContext.broadcast((pair, n, n == most[b]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = table.value
        write = GroupText()
        for batch in _slices(batches):
            links, limits = _links(batch)
            at = np.searchsorted(pair, links)
            total, good = (np.concatenate([[0], np.cumsum(v[at])]) for v in (n, best))
            sides = [_lists(batch.column(c)) for c in ("a_ids", "b_ids", "a_sizes", "b_sizes")]
            hashes = []
            for k in range(len(batch)):
                parts = [v[f[k]:f[k + 1]] for v, f in sides]
                hashes.append(hashlib.sha256(write(*parts).encode()).hexdigest() if len(parts[0]) else "")
            counts = [np.diff(f) for _, f in sides[:3]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, counts), pa.array(np.diff(limits)),
                 pa.array(np.diff(good[limits])), pa.array(np.diff(total[limits])), pa.array(hashes)],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(digest, DIGEST)


def align_documents(docs: DataFrame, **files: str) -> DataFrame:
    """Align ``docs`` and describe every document's alignment.

    Rows of token ids are long, so the session's Arrow batches are limited to 16
    MB from here on; that changes no result."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))
    return alignment_digests(staged(aligned_tokens(docs, **files), "aligned"))
