"""Token alignment against a plain comparison of byte ranges.

All texts here are made up for the tests."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from keyledger.llm.alignment import align_documents, aligned_tokens
from keyledger.llm.staging import staged

TEXTS = ["The tokenisation of unbelievable words, twice: unbelievable!", "été 😀 naïve\n\n  don't   stop",
         "a", " ", None, "", "<s> <|endoftext|> </s><0x41>", "held ▁ here", "日本語のテキスト и русский",
         "a", "x" * 5000, "word " * 4000, "nul \0 and tab\t."]


def byte_tokens(text):
    """Ids and bytes of both sides' tokens, by the libraries' own offsets."""
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    bpe.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}
    a = [(i, bytes(byte[c] for c in bpe.id_to_token(i)))
         for i in bpe.encode(" " + text, add_special_tokens=False).ids]
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
         for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    return a, b


def ends(tokens):
    out, at = {}, 0
    for i, raw in tokens:
        at += len(raw)
        out[at] = i
    return out


def expected(texts):
    rows = []
    for text in texts:
        a, b = byte_tokens(text) if text else ([], [])
        whole = b" " + (text or "").encode()
        if not text or any(b"".join(raw for _, raw in side) != whole for side in (a, b)):
            a, b = [], []
        rows.append((ends(a), ends(b)))
    counts = Counter((a[e], b[e]) for a, b in rows for e in a.keys() & b.keys())
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    out = []
    for a, b in rows:
        shared, groups, before = sorted(a.keys() & b.keys()), [], 0
        for e in shared:
            groups.append("|".join(",".join(str(i) for at, i in side.items() if before < at <= e) for side in (a, b)))
            before = e
        n = [counts[a[e], b[e]] for e in shared]
        out.append((len(a), len(b), len(shared), len(shared),
                    sum(counts[a[e], b[e]] == best[b[e]] for e in shared), sum(n),
                    hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    return out


def test_alignment_matches_byte_ranges(spark):
    rows = [(k, t, "clash") for k, t in enumerate(TEXTS)]
    docs = staged(spark.createDataFrame(rows, "doc_id long, text string, a_ids string"), "test-rows")
    found = {r[0]: tuple(r)[1:] for r in align_documents(docs).collect()}
    assert [found[k] for k in range(len(TEXTS))] == expected(TEXTS)


def test_groups_join_to_the_text(spark):
    docs = spark.createDataFrame([(None, "some wording here"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in aligned_tokens(docs).collect()}
    assert rows[3].a_ids == [] and rows[3].b_sizes == []
    r = rows[None]
    assert (sum(r.a_sizes), sum(r.b_sizes)) == (len(r.a_ids), len(r.b_ids))


def test_nothing_to_align(spark):
    docs = staged(spark.createDataFrame([], "doc_id long, text string"), "test-rows")
    assert align_documents(docs).count() == 0
