"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one that also
holds what sets toxic text apart.  A window of a text (a word) is compressed
with both.  Ordinary words cost the same; a slur, or another form of one,
costs several bytes less with the toxic dictionary.  How many bytes count as a
hit, and how likely a text with so many hits is toxic, is calibrated on
labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.llm.staging import staged

SPACES = r"[\x20\x09-\x0D]+"
#: Put before every window.  Both dictionaries end with it, so both outputs pay
#: for starting a block with matches, and only the window makes a difference.
LEAD_IN = bytes([*range(1, 9), *range(128, 160)])
LEVEL = 19


@dataclass
class ToxicityModel:
    """Contents of the two dictionaries, the number of saved bytes that makes a
    hit, and the probability of toxicity with 0, 1, 2 ... hits."""

    ordinary: bytes
    toxic: bytes
    saved: int = 4
    probability: list[float] = field(default_factory=lambda: [0.0, 1.0])
    memory: dict[bytes, int] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("memory", "_pair")} | {"memory": {}}

    def savings(self, words: list[bytes], remembered: int = 400_000) -> np.ndarray:
        """Bytes that the toxic dictionary saves on each window."""
        if not hasattr(self, "_pair"):
            self._pair = [_compressor(self.ordinary), _compressor(self.toxic)]
        ordinary, toxic = self._pair
        if len(self.memory) > remembered:
            self.memory.clear()
        out = np.empty(len(words), np.int32)
        for k, word in enumerate(words):
            n = self.memory.get(word)
            if n is None:
                window = LEAD_IN + b" " + word + b" "
                n = len(ordinary.compress(window)) - len(toxic.compress(window))
                self.memory[word] = n
            out[k] = n
        return out

    def hits(self, texts: pa.Array, levels: list[int]) -> np.ndarray:
        """Per text, the number of windows that save each of ``levels`` bytes."""
        words = pc.split_pattern_regex(pc.utf8_lower(texts), SPACES)
        row = pc.list_parent_indices(words).to_numpy()
        coded = pc.list_flatten(words).dictionary_encode()
        saved = self.savings([w.encode() for w in coded.dictionary.to_pylist()])
        saved = saved[coded.indices.to_numpy()]
        return np.stack([np.bincount(row[saved >= n], minlength=len(texts)) for n in levels], 1)


def _compressor(content: bytes):
    import zstandard

    options = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, write_content_size=0, write_checksum=0, write_dict_id=0)
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=options)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=options)


def train(labelled: DataFrame, common_words: int = 12_000, toxic_words: int = 2_000,
          min_score: float = 5.0, min_lift: float = 8.0, check_rows: int = 2_000,
          fit_rows: int = 10_000) -> ToxicityModel:
    """Fit a model to ``text`` and ``toxic`` (0 or 1) of ``labelled`` rows: of each
    class about ``fit_rows``, drawn by a hash of the text, or all if fewer.

    A word counts once for each different word that follows it, so copied
    documents weigh nothing extra.  The toxic dictionary adds the words that
    exceed their expected count in toxic text by ``min_score`` standard
    deviations and ``min_lift`` times; both dictionaries are bounded by the
    numbers of words.  Calibration uses up to ``check_rows`` texts of each
    class, those of smallest hash.  Rows without text or label are left out; without toxic or without
    ordinary texts nothing is ever toxic."""
    rows = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, fit_rows / sizes.get(1, 1)).otherwise(fit_rows / sizes.get(0, 1))
    rows = staged(rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)), "labelled")
    words = F.split(F.lower("text"), SPACES)
    pairs = F.arrays_zip(words.alias("word"), F.slice(words, 2, F.size(words)).alias("next"))
    seen = rows.select("toxic", F.explode(pairs).alias("p")).select("toxic", "p.word", "p.next").where(
        "word != ''").distinct()
    counts = staged(seen.groupBy("word").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o")), "word-counts")
    total = counts.agg(F.sum("t"), F.sum("o")).first()
    if not total[0] or not total[1]:
        return ToxicityModel(b"", b"", 1 << 20, [0.0, 0.0])
    share = total[0] / (total[0] + total[1])
    expected = (F.col("t") + F.col("o")) * share
    score = (F.col("t") - expected) / F.sqrt(expected * (1 - share) + 0.5)
    lifted = F.col("t") * total[1] >= F.lit(min_lift * total[0]) * (F.col("o") + 1)
    slurs = counts.where((score >= min_score) & lifted)
    slurs = [r[0] for r in slurs.orderBy(score.desc(), "word").limit(toxic_words).collect()]
    common = counts.where("o > 0").orderBy(F.desc("o"), "word").limit(common_words).select("word").collect()
    common = [r[0] for r in common if r[0] not in set(slurs)]
    # The most telling words come last, where matches are cheapest.
    ordinary, toxic = (b" ".join([b"", *(w.encode() for w in reversed(part)), b""]) for part in (common, slurs))
    model = ToxicityModel(ordinary + LEAD_IN, ordinary + toxic + LEAD_IN)
    _calibrate(model, rows, check_rows)
    return model


def _calibrate(model: ToxicityModel, rows: DataFrame, check_rows: int) -> None:
    """Choose the hit size that tells the classes apart best, and the share of
    toxic texts by number of hits (in equal classes, never falling)."""
    levels, counts = [3, 4, 5, 6], []
    for label in (0, 1):
        texts = rows.where(F.col("toxic") == label).select("text").orderBy(F.xxhash64("text", F.lit(1)), "text").limit(
            check_rows).toArrow()["text"]
        texts = texts.combine_chunks()
        counts.append(np.concatenate([model.hits(texts[k:k + 50], levels) for k in range(0, len(texts), 50)]))
    clean, toxic = counts
    best = int(np.argmax((toxic > 0).mean(0) - 2 * (clean > 0).mean(0)))
    model.saved = levels[best]
    rates = []
    for n in range(4):
        a, b = ((np.minimum(x[:, best], 3) == n).sum() for x in (toxic, clean))
        rates.append((a / len(toxic) + 1e-3) / (a / len(toxic) + b / len(clean) + 2e-3))
    model.probability = np.maximum.accumulate(rates).tolist()


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``predicted`` and ``hits`` for the whole
    text of every row.  A null or empty text has no hits."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                hits = m.hits(part.column(1).fill_null(""), [m.saved])[:, 0]
                value = np.array(m.probability)[np.minimum(hits, len(m.probability) - 1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(value), pa.array((value >= 0.5).astype(np.int32)),
                     pa.array(hits.astype(np.int64))], ["doc_id", "score", "predicted", "hits"])

    return docs.select("doc_id", "text").mapInArrow(
        rate, "doc_id long, score double, predicted int, hits long")
