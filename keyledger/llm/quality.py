"""Quality rules and an n-gram likelihood ratio for documents.

Tokens and token pairs are hashed into buckets.  The trusted documents and the
whole corpus each give a distribution over the buckets; a document's score is
the mean log ratio of the two over its n-grams, so length plays no part.  Text
that looks like the trusted documents scores about zero or more, and text made
of what they lack scores far below.  Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
TOKEN = r"[^\s\p{Punct}]+|\p{Punct}+"
SYMBOLS = r"[#*$%&|<>]"

# Words in three-word windows that occur twice or more.  The windows' hashes
# are sorted with the position in their low bits, so equal ones meet; few texts
# have any, and only those are sorted.
_WINDOWS = "transform(h, (x, i) -> if(i + 2 < n_words, xxhash64(x, h[i + 1], h[i + 2]), cast(i as bigint)))"
_PLACED = "sort_array(transform(windows, (x, i) -> shiftleft(x, bits) | cast(i as bigint)))"
_REPEATED = ("transform(filter(s, (x, i) -> (x & (shiftleft(1L, bits) - 1)) + 2 < n_words and "
             "(shiftrightunsigned(x ^ get(s, i - 1), bits) = 0 or "
             "shiftrightunsigned(x ^ get(s, i + 1), bits) = 0)), x -> x & (shiftleft(1L, bits) - 1))")
_COVERED = (f"aggregate(sort_array(flatten(transform(array({_PLACED}), s -> {_REPEATED}))), "
            "named_struct('words', 0L, 'end', 0L), (a, i) -> "
            "named_struct('words', a.words + i + 3 - greatest(i, a.end), 'end', i + 3), a -> a.words)")


def _computed_once(df: DataFrame, keep: list[str], **values: Column) -> DataFrame:
    """``df``'s columns ``keep`` and the new ``values``.

    The values pass through a one-row generator.  A later filter on them would
    otherwise be moved below the steps that build them, which puts a text's
    whole word list into functions called for each of its words."""
    row = F.struct(*[v.alias(k) for k, v in values.items()])
    return df.select(*keep, F.inline(F.array(row)))


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def rule_columns(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` of every whole text (0 for null)."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    parts = docs.select(*docs.columns, _matches(text, WORD).alias("words"), lines.alias("lines"))
    counted = parts.select(
        *docs.columns, F.transform("words", lambda w: F.xxhash64(w)).alias("h"),
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.ceil(F.log2(F.size("words") + 1)).cast("int").alias("bits"))
    kept = [c for c in counted.columns if c not in ("h", "bits")]
    windows = counted.select(*kept, "bits", F.expr(_WINDOWS).alias("windows"))
    repeats = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.expr(_COVERED))
    return _computed_once(windows, kept, n_repeat_words=F.coalesce(repeats, F.lit(0)).cast("long"))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = 1 << 14,
                      trusted_rows: int = 50_000, prior: float = 5.0) -> DataFrame:
    """One row, ``weights``: the log ratio of trusted to corpus share by bucket.

    ``buckets`` is a power of two.  The corpus share counts all ``docs``.  The trusted share counts the
    documents whose ``doc_id`` is in ``trusted``, up to ``trusted_rows`` of them
    by hash, and is drawn to the corpus share by ``prior`` counts per bucket, so
    a rare n-gram says nothing."""
    ids = (trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
           .limit(trusted_rows).withColumn("good", F.lit(1)))
    found = docs.join(F.broadcast(ids), "doc_id", "left").select("good", _matches(F.col("text"), TOKEN).alias("t"))
    # Rows of a token and the next one; the last token alone ends the pairs.
    pairs = found.select("good", F.inline(F.arrays_zip(
        F.col("t").alias("a"), F.slice("t", 2, F.greatest(F.size("t"), F.lit(0))).alias("b"))))
    word, pair = F.hash("a"), F.hash(F.hash("a"), F.when(F.col("b").isNotNull(), F.hash("b")))
    grams = pairs.select("good", F.explode(F.array(*[x.bitwiseAND(buckets - 1) for x in (word, pair)]))
                         .alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("all"), F.count("good").alias("good"))
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    rows = every.join(counts, "bucket", "left").fillna(0)
    listed = rows.agg(F.sort_array(F.collect_list(F.struct("bucket", "all", "good"))).alias("c"),
                      F.sum("all").alias("n"), F.sum("good").alias("g"))
    return listed.select(F.expr(
        f"transform(c, x -> if(n = 0, 0D, ln((x.good + {prior * buckets}D * (x.all + 1) / (n + {buckets}))"
        f" / (g + {prior * buckets}D) / ((x.all + 1) / (n + {buckets})))))").alias("weights"))


def judge(docs: DataFrame, trusted: DataFrame, min_ratio: float = -0.25, min_words: int = 50,
          max_repeated: int = 50, buckets: int = 1 << 14) -> DataFrame:
    """Rule columns, ``log_ratio``, ``base_failed`` and ``kept`` for every
    ``doc_id``.

    A text fails the rules with fewer than ``min_words`` words or more than
    ``max_repeated`` percent of them in repeated three-word windows.  Of the
    others those with a mean log ratio of ``min_ratio`` or more are kept.  A
    null text has no words and fails.  Repeated rows are judged alike."""
    weights = likelihood_ratios(docs, trusted, buckets).scalar()
    ruled = rule_columns(docs.select("doc_id", "text"))
    hashed = (ruled.withColumn("t", _matches(F.coalesce("text", F.lit("")), TOKEN))
              .withColumn("t", F.transform("t", lambda x: F.hash(x))).withColumn("w", weights))
    total = F.expr(f"aggregate(transform(t, (x, i) -> w[x & {buckets - 1}] + "
                   f"w[hash(x, get(t, i + 1)) & {buckets - 1}]), 0D, (a, g) -> a + g)")
    scored = _computed_once(hashed, [c for c in ruled.columns if c != "text"],
                            log_ratio=F.when(F.size("t") > 0, total / (2 * F.size("t"))).otherwise(0.0))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_ratio)))
