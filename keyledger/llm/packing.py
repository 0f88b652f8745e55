"""Packing token pieces of documents into training sequences.

``tokenized_pieces`` cuts only documents that are longer than a sequence.
``pack_pieces`` then fills sequences by vector best-fit: a sequence has a
residual capacity of tokens, of documents and of attention cost (the sum of
squared piece lengths), and a piece goes to the open sequence that scores best
among those where all three suffice.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger.llm.staging import staged

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
                "ids array<int>")


@lru_cache(maxsize=2)
def encoding(ranks_file: str):
    """The byte-level BPE of a file of ``base64(token) rank`` lines.  The id
    after the last rank stands for the end of a text."""
    import tiktoken

    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)})


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenized_pieces(docs: DataFrame, ranks_file: str | None = None, max_tokens: int = 1024,
                     end_id: int = 2, keep_ids: bool = False, read_marks: bool = False) -> DataFrame:
    """Token pieces of every document (``doc_id``, ``text``): one piece, or for
    a document of more than ``max_tokens`` ids full pieces after a first one
    that takes the remainder.

    Each text ends with ``end_id``; a null or empty text is that id alone.
    ``<|endoftext|>`` inside a text is ordinary text, or the one id it stands
    for with ``read_marks``.  Repeated rows give repeated pieces, other columns
    are ignored, an empty table gives no piece.  ``ids`` is null unless
    ``keep_ids``."""
    marks = "all" if read_marks else set()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(ranks_file or default_ranks_file())
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*enc.encode(text.as_py() or "", allowed_special=marks, disallowed_special=()), end_id], "<u4")
                cuts = [0, *range(len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens)]
                rows += [(doc, n, a, b - a, zlib.crc32(ids[a:b].tobytes()),
                          ids[a:b].astype(np.int32) if keep_ids else None)
                         for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, capacities: tuple[int, int, int],
             weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3),
             score: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of every piece of ``lengths``.

    ``capacities`` are tokens, pieces and summed squared lengths of a bin.
    Pieces are placed from the longest.  ``score="norm"`` takes the bin with
    the smallest weighted norm of what is left after placing; ``"dot"`` takes
    the largest weighted product of demand and residual, which spreads the
    load.  Ties go to the oldest bin.  No piece is refused: one that exceeds a
    capacity on its own gets a bin for itself."""
    capacity = np.array(capacities, float)
    w = np.array(weights, float)
    bins, offsets = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    open_bins = np.empty((len(lengths), 3))
    names = np.empty(len(lengths), np.int64)
    used, made = 0, 0
    smallest = lengths.min() if len(lengths) else 0
    for i in order:
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2]) / capacity
        left = open_bins[:used] - need
        fits = np.flatnonzero((left >= -1e-12).all(axis=1))
        if len(fits):
            value = (left[fits] ** 2 @ w) if score == "norm" else -(open_bins[fits] * need) @ w
            k = fits[np.argmin(value)]
            offsets[i] = round((1 - open_bins[k, 0]) * capacity[0])
            open_bins[k] = left[k]
        else:
            k = used
            open_bins[k], names[k] = 1 - need, made
            used, made = used + 1, made + 1
        bins[i] = names[k]
        if open_bins[k, 0] * capacity[0] < smallest - 0.5:  # nothing fits any more
            used -= 1
            open_bins[k], names[k] = open_bins[used], names[used]
    return bins, offsets


def pack_pieces(pieces: DataFrame, max_tokens: int = 1024, max_pieces: int = 1024,
                max_attention: int = 1024 ** 2, score: str = "norm",
                shard_pieces: int = 16384) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces`` (with
    ``length``); all other columns are kept.

    The rows are staged once under a number.  Only numbers and lengths are
    packed, and the places found are joined to the rows.  Numbers are dealt at
    random into shards of about ``shard_pieces``, each packed on its own, so no
    task grows with the input; a shard leaves about one sequence partly filled.
    Repeated rows are separate pieces."""
    taken = {"sequence_id", "offset", "_row"} & set(pieces.columns)
    if taken:
        raise ValueError(f"columns are already there: {sorted(taken)}")
    pieces = staged(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    shards = max(1, -(-pieces.count() // shard_pieces))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(rows["length"].to_numpy(),
                                 (max_tokens, max_pieces, max_attention), score=score)
        return pd.DataFrame({"_row": rows["_row"], "sequence_id": bins + (int(key[0]) << 32), "offset": offsets})

    places = (pieces.select("_row", "length").withColumn("_shard", F.pmod(F.xxhash64("_row"), F.lit(shards)))
              .repartition(shards, "_shard").groupBy("_shard")
              .applyInPandas(pack, "_row long, sequence_id long, offset long"))
    return pieces.join(staged(places, "places"), "_row").drop("_row")


def pack_documents(docs: DataFrame, ranks_file: str | None = None, max_tokens: int = 1024,
                   max_pieces: int = 1024, keep_ids: bool = True, read_marks: bool = False) -> DataFrame:
    """Tokenise ``docs`` and pack all of them into sequences: one row per piece
    with its place and token ids, as ``training_sequences`` reads them.  Without
    ``keep_ids`` only the places are worked out."""
    pieces = tokenized_pieces(docs, ranks_file, max_tokens, keep_ids=keep_ids, read_marks=read_marks)
    return pack_pieces(pieces, max_tokens, max_pieces, max_tokens ** 2)


def training_sequences(packed: DataFrame) -> DataFrame:
    """Token ids and piece limits of every sequence of a packed table that
    kept its ``ids``: the rows a trainer reads."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id", F.flatten("p.ids").alias("ids"),
        F.col("p.offset").alias("piece_offsets"), F.col("p.doc_id").alias("doc_ids"))
