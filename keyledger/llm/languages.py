"""Language identification with character n-gram models.

Each language has an interpolated Kneser-Ney model of four characters, trained
on labelled documents.  Spark counts the n-grams of all of them; the models are
fitted from the counts and kept as sorted arrays of n-gram codes.  A document
gets the language whose model gives its letters the lowest cross-entropy per
character, and is rejected where even that is far above what the language's own
documents show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.llm.staging import staged, unused_name
from keyledger.llm.word_hashes import SLICE_BYTES, U64, as_array, mix, split_rows

ORDER = 4
UNDETERMINED = "und"
_letters: list[np.ndarray] = []


def _is_letter(units: np.ndarray) -> np.ndarray:
    """For each UTF-16 unit, whether it is a letter or half of one."""
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    letter = _letters[0][units]
    high = np.flatnonzero((units[:-1] & 0xFC00 == 0xD800) & (units[1:] & 0xFC00 == 0xDC00))
    point = 0x10000 + ((units[high].astype(np.int64) & 0x3FF) << 10) + (units[high + 1] & 0x3FF)
    letter[high] = letter[high + 1] = _letters[0][point]
    return letter


def letter_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """4-grams of the lower-cased letters of ``texts``, each run of anything
    else read as one space: codes, the row of each, and letters per row.

    A code packs four UTF-16 units into 64 bits, so it is exact, and a
    shorter n-gram is the code's low bits.  Each text is padded in front."""
    units = [np.frombuffer(t.lower().encode("utf-16-le", "surrogatepass"), "<u2") for t in texts]
    lengths = np.array([len(u) + ORDER for u in units], np.int64)
    flat = np.full(int(lengths.sum()), 32, np.uint16)
    first = np.cumsum(lengths) - lengths
    for at, u in zip(first + ORDER - 1, units):
        flat[at:at + len(u)] = u
    row = np.repeat(np.arange(len(texts)), lengths)
    letter = _is_letter(flat)
    flat[~letter] = 32
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    for k in range(ORDER - 1):
        keep[first + k] = True
    flat, row, letter = flat[keep].astype(U64), row[keep], letter[keep]
    codes = (flat[:-3] << U64(48)) | (flat[1:-2] << U64(32)) | (flat[2:-1] << U64(16)) | flat[3:]
    inside = row[:-3] == row[3:]
    return codes[inside], row[3:][inside], np.bincount(row[letter], minlength=len(texts))


class SortedTable:
    """Values by 64-bit key: keys sorted by their hash, with the place of each
    leading-bits range, so that a lookup steps over a few neighbours."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        h = mix(keys)
        order = np.argsort(h)
        self.keys, self.hashes, self.values = keys[order], h[order], values[order]
        bits = max(8, int(np.ceil(np.log2(len(keys) + 1))) + 2)
        self.shift = U64(64 - bits)
        self.places = np.searchsorted(self.hashes >> self.shift, np.arange(1 << bits, dtype=U64))
        counts = np.diff(np.append(self.places, len(keys)))
        self.steps = int(counts.max()) if len(keys) else 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of every key, -1 where there is none."""
        h = mix(keys)
        out = np.full(len(keys), -1, np.int64)
        if not len(self.hashes):
            return out
        at = np.minimum(self.places[(h >> self.shift).astype(np.int64)], len(self.hashes) - 1)
        hit = self.hashes[at] == h
        out[hit] = at[hit]
        rest = np.flatnonzero(~hit)
        for _ in range(self.steps - 1):
            at_rest = np.minimum(at[rest] + 1, len(self.hashes) - 1)
            at[rest] = at_rest
            hit = self.hashes[at_rest] == h[rest]
            out[rest[hit]] = at_rest[hit]
            rest = rest[~hit & (self.hashes[at_rest] < h[rest])]
        return out


class KneserNey:
    """Interpolated Kneser-Ney model of one language.

    ``grams`` has, by length, n-grams with their discounted counts, and
    ``contexts`` what precedes their last character: its whole count, and the
    part of it that no stored n-gram has, which goes to the shorter n-grams.
    So the probabilities after any context sum to one whatever is stored."""

    def __init__(self, grams: dict[int, SortedTable], contexts: dict[int, SortedTable]):
        self.grams, self.contexts = grams, contexts

    def probability(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Probability of each n-gram's last character after the others."""
        if order == 0:
            return np.full(len(codes), 1.0 / (1 << 16))
        lower = self.probability(codes & U64((1 << 16 * (order - 1)) - 1), order - 1)
        c = self.contexts[order].find(codes >> U64(16))
        g = self.grams[order].find(codes)
        total, free = self.contexts[order].values[c].T
        seen = np.where(g >= 0, self.grams[order].values[g], 0.0)
        return np.where(c >= 0, (seen + free * lower) / total, lower)


@dataclass
class LanguageModel:
    """Models by language, the joint table of all their 4-grams' log
    probabilities, and per language the median and spread of the cross-entropy
    of its documents and the share of 4-grams that a new document would add."""

    languages: list[str]
    models: list[KneserNey]
    table: SortedTable
    usual: np.ndarray

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy in nats per character of each text under each
        language, and the number of letters of each text."""
        codes, row, letters = letter_grams(texts)
        at = self.table.find(codes)
        logs = self.table.values[at]
        new = np.flatnonzero(at < 0)
        if len(new):
            unseen, back = np.unique(codes[new], return_inverse=True)
            logs[new] = np.stack([np.log(m.probability(unseen)) for m in self.models], 1)[back]
        n = np.maximum(np.bincount(row, minlength=len(texts)), 1)
        return np.stack([-np.bincount(row, logs[:, k], len(texts)) / n
                         for k in range(len(self.languages))], 1), letters


def gram_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``code`` and ``n``: how often each 4-gram occurs in all texts
    of each language.  Tasks add up their own batches before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, langs = as_array(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False)
            for lang in np.unique(langs.astype(str)):
                texts = column.filter(pa.array(langs == lang))
                parts = [np.unique(letter_grams(texts[lo:hi].to_pylist())[0], return_counts=True)
                         for lo, hi in split_rows(texts, SLICE_BYTES)]
                codes, back = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                n = np.bincount(back, np.concatenate([p[1] for p in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes)), pa.array(codes.view(np.int64)), pa.array(n)],
                    ["lang", "code", "n"])

    labelled = docs.where("lang is not null and text is not null").select("text", "lang")
    return (labelled.mapInArrow(count, "lang string, code long, n long")
            .groupBy("lang", "code").agg(F.sum("n").alias("n")))


def gram_levels(docs: DataFrame) -> DataFrame:
    """``size``, ``lang``, ``code`` and ``n`` of all n-grams of up to four
    characters: how often a 4-gram occurs, and how many different characters
    stand before a shorter one."""
    grams = staged(gram_counts(docs), "letter-grams")
    levels = grams.select(F.lit(ORDER).alias("size"), "lang", "code", "n")
    for size in range(ORDER - 1, 0, -1):
        shorter = F.col("code").bitwiseAND(F.lit((1 << 16 * size) - 1))
        grams = grams.groupBy("lang", shorter.alias("code")).agg(F.count("*").alias("n"))
        levels = levels.unionByName(grams.withColumn("size", F.lit(size)))
    return staged(levels, "letter-gram-levels")


def _least_count(counts: np.ndarray, grams: np.ndarray, whole_grams: int) -> int:
    """The count from which on a language's n-grams are stored, where
    ``grams`` of them have each of the ``counts``."""
    order = np.argsort(-counts)
    room = np.sqrt(float(whole_grams) * max(whole_grams, grams.sum()))
    fits = np.cumsum(grams[order]) <= room
    return int(counts[order][fits].min() if fits.any() else counts.max())


def _by_language(rows: pa.Table, languages: list[str]) -> dict[tuple[str, int], SortedTable]:
    """A table of the last columns by ``code`` for each language and size."""
    lang = pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
    size, code = rows["size"].to_numpy(), rows["code"].to_numpy().view(U64)
    values = np.stack([rows[k].to_numpy() for k in rows.column_names[3:]], 1)
    out = {}
    for k, name in enumerate(languages):
        for n in range(1, ORDER + 1):
            mine = (lang == k) & (size == n)
            out[name, n] = SortedTable(code[mine], values[mine] if values.shape[1] > 1 else values[mine, 0])
    return out


def train(docs: DataFrame, whole_grams: int = 1_000_000, min_letters: int = 50,
          discount: float = 0.75) -> LanguageModel:
    """Fit the models to ``text`` and ``lang`` of ``docs``.

    All rows with both are counted, and all counts go into the models' totals.
    Each language stores all its n-grams of a length up to ``whole_grams``;
    of more, it stores the most frequent, as many as the geometric mean of that
    number and theirs, whatever the other languages have.  Without labelled
    rows the model knows no language and leaves every text undetermined."""
    levels = gram_levels(docs)
    counts = levels.groupBy("size", "lang", "n").agg(F.count("*").alias("grams")).toPandas()
    languages = sorted(counts["lang"].unique())
    if not languages:
        return LanguageModel([], [], SortedTable(np.empty(0, U64), np.empty((0, 0))), np.empty((0, 3)))
    least = [(int(size), lang, _least_count(g["n"].to_numpy(), g["grams"].to_numpy(), whole_grams))
             for (size, lang), g in counts.groupby(["size", "lang"])]
    marked = levels.join(F.broadcast(docs.sparkSession.createDataFrame(
        least, "size int, lang string, least long")), ["size", "lang"])
    kept = F.when(F.col("n") >= F.col("least"), F.col("n") - discount)
    grams = _by_language(marked.select("size", "lang", "code", kept.alias("seen"))
                         .where("seen is not null").toArrow(), languages)
    contexts = _by_language(
        marked.groupBy("size", "lang", F.shiftrightunsigned("code", 16).alias("code"))
        .agg(F.sum("n").cast("double").alias("total"), (F.sum("n") - F.sum(kept)).alias("free"))
        .where("free is not null").toArrow(), languages)
    sizes = range(1, ORDER + 1)
    models = [KneserNey({n: grams[k, n] for n in sizes}, {n: contexts[k, n] for n in sizes})
              for k in languages]
    codes = np.unique(np.concatenate([grams[k, ORDER].keys for k in languages]))
    logs = np.stack([np.log(m.probability(codes)) for m in models], 1)
    model = LanguageModel(languages, models, SortedTable(codes, logs), np.empty((0, 3)))
    usual = {r.lang: (r.usual, r.spread) for r in _usual_entropies(docs, model, min_letters).collect()}
    whole = counts[counts["size"] == ORDER]
    letters = (whole["n"] * whole["grams"]).groupby(whole["lang"]).sum()
    once = whole[whole["n"] == 1].set_index("lang")["grams"]
    model.usual = np.array([(*usual[k], once.get(k, 0) / letters[k]) for k in languages])
    return model


def _usual_entropies(docs: DataFrame, model: LanguageModel, min_letters: int) -> DataFrame:
    """``lang``, and the median (``usual``) and ``spread`` of the cross-entropy
    that its own model gives all documents of a language.

    Texts under ``min_letters`` letters count only in languages with fewer than
    30 longer ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            column = as_array(batch.column(0))
            lang = pc.index_in(batch.column(1), pa.array(m.languages)).fill_null(0).to_numpy()
            for lo, hi in split_rows(column, SLICE_BYTES):
                entropy, letters = m.entropies(column[lo:hi].to_pylist())
                own = entropy[np.arange(hi - lo), lang[lo:hi]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[lo:hi], pa.array(letters), pa.array(own)], ["lang", "letters", "entropy"])

    labelled = docs.where("lang is not null and text is not null").select("text", "lang")
    found = staged(labelled.mapInArrow(measure, "lang string, letters long, entropy double")
                   .where("letters > 0"), "own-entropies")
    long = F.col("letters") >= min_letters
    middle = found.groupBy("lang").agg(
        F.count_if(long).alias("n"), F.percentile_approx("entropy", 0.5).alias("all"),
        F.percentile_approx(F.when(long, F.col("entropy")), 0.5).alias("long"))
    middle = middle.select("lang", F.when(F.col("n") >= 30, min_letters).otherwise(1).alias("least"),
                           F.when(F.col("n") >= 30, F.col("long")).otherwise(F.col("all")).alias("usual"))
    return (found.join(F.broadcast(middle), "lang").where("letters >= least").groupBy("lang", "usual")
            .agg((F.percentile_approx(F.abs(F.col("entropy") - F.col("usual")), 0.5) * 1.5).alias("spread")))


def identify(docs: DataFrame, model: LanguageModel, columns: tuple[str, ...] = ("doc_id",),
             reject_above: float = 1.0, sharpness: float = 10.0) -> DataFrame:
    """``columns`` of every row, then ``lang_pred``, ``score``,
    ``cross_entropy`` and ``rejected`` for its whole text.

    Null texts and texts without a letter are ``und`` with score 0, and
    rejected.  ``score`` is the winner's share when languages are weighed by
    ``exp(-sharpness * cross-entropy)``.  A text is rejected where its
    cross-entropy exceeds the usual one of its language by ``reject_above``
    nats, plus six usual spreads and margins for short texts and for languages
    known from little text.  Equal languages resolve to the first by name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = {"lang_pred": "string", "score": "double", "cross_entropy": "double", "rejected": "boolean"}
    clash = set(added) & set(columns)
    if clash:
        raise ValueError(f"columns are already there: {sorted(clash)}")
    schema = docs.select(*columns).schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    names, width = schema.names, len(columns)
    text = docs["text"].alias(unused_name(docs, "text_"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            column = as_array(batch.column(width))
            for lo, hi in split_rows(column, SLICE_BYTES):
                found = _labels(m, column[lo:hi].to_pylist(), reject_above, sharpness)
                kept = [batch.column(k)[lo:hi] for k in range(width)]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, found)], names)

    return docs.select(*columns, text).mapInArrow(label, schema)


def _labels(m: LanguageModel, texts: list[str], reject_above: float, sharpness: float) -> tuple:
    if not m.languages:
        n = len(texts)
        return [UNDETERMINED] * n, np.zeros(n), np.full(n, np.nan), np.ones(n, bool)
    entropy, letters = m.entropies(texts)
    best = entropy.argmin(1)
    lowest = entropy[np.arange(len(texts)), best]
    score = 1 / np.exp(-sharpness * (entropy - lowest[:, None])).sum(1)
    usual, spread, unseen = m.usual[best].T
    empty = letters == 0
    limit = usual + reject_above + 6 * spread + 6 * unseen + 6 / np.sqrt(np.maximum(letters, 1))
    names = np.where(empty, UNDETERMINED, np.array(m.languages, object)[best])
    return names.tolist(), np.where(empty, 0.0, score), lowest, empty | (lowest > limit)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept away from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold
