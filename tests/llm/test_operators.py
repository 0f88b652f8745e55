"""The training-data operators against brute-force versions on small rows.

All texts here are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyledger.llm import (
    chat, languages, mixing, near_duplicates, near_vectors, packing, quality, repeats, surrogates, toxicity,
)
from keyledger.llm.components import connected_components
from keyledger.llm.staging import staged

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, later string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n):
    return " ".join(rng.choice(["sun", "rain", "wind", "tree", "stone", "river", "bird", "cloud"])
                    + rng.choice("aeiouxyz") + rng.choice("bcdfgklm") for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    base = [prose(rng, 120) for _ in range(12)]
    texts = base + base[:4] + [" ".join(t.split()[:-4] + ["new", "end", "here", "now"]) for t in base[:6]]
    texts += [base[0] + "\n" + base[1], None, "", " \t\n", "one", "one", "a b c", "été 😀 \x0b word",
              "same line here\nsame line here\n\nsame line here", prose(rng, 6000)]
    return [(k * 3 + 1, t, "en", f"s{k % 4}" if k % 5 else None, k, "x") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return staged(spark.createDataFrame(rows, SCHEMA), "test-rows")


@pytest.fixture(scope="module")
def nothing(spark):
    return staged(spark.createDataFrame([], SCHEMA), "test-rows")


def test_components(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (3, 9), (7, 8), (8, 8), (5, 4)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {3: 3, 4: 3, 5: 3, 9: 3, 7: 7, 8: 7}


def shingle_bag(text):
    w = WORD.findall(text)
    return Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) if len(w) >= 5 else Counter([tuple(w)])


def test_near_duplicates_match_all_pairs(docs, rows, nothing):
    bags = {r[0]: shingle_bag(r[1]) for r in rows if r[1] is not None}
    group = {r[0]: r[0] for r in rows}
    for _ in rows:
        for a in bags:
            for b in bags:
                if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                    group[a] = group[b] = min(group[a], group[b])
    for block in (16, 0):  # 0: every band is compared in blocks
        found = near_duplicates.near_duplicate_groups(docs, pair_members=block, block_rows=4)
        assert {r.doc_id: r.group_id for r in found.collect()} == group
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_signatures_estimate_the_weighted_overlap():
    row = np.repeat([0, 1], 300)
    item = np.tile(np.arange(300, dtype=np.uint64) * np.uint64(7919) + np.uint64(1), 2)
    weight = np.concatenate([np.full(300, 3), np.tile([1, 5], 150)])
    s = near_duplicates.bag_signatures(row, item, weight, 2, 4000)
    assert abs((s[0] == s[1]).mean() - (1 + 3) / (3 + 5)) < 0.03


def test_only_texts_in_demand_are_joined(spark, docs, rows):
    wanted = {rows[3][0], rows[7][0]}
    ids = spark.createDataFrame([(i,) for i in [*wanted, *wanted, 10_000]], "a long")
    assert {r.doc_id for r in near_duplicates.texts_of(ids, docs).collect()} == wanted
    crowded = {r.doc_id for r in near_duplicates.texts_of(ids, docs, filter_bits=6).collect()}
    assert wanted <= crowded  # a small filter lets others through but loses none


def test_repeats_match_a_scan_in_order(docs, rows, nothing):
    seen, later = set(), {}
    for doc, text, *_ in rows:
        w = WORD.findall(text or "")
        for i in range(len(w) - 19):
            run = tuple(w[i:i + 20])
            if run in seen:
                later.setdefault(doc, set()).add(i)
            seen.add(run)
    for limit in (100_000, 1):  # 1: every phrase is lengthened to a whole run
        found = {}
        for r in repeats.maximal_repeats(docs, group_rows=limit).collect():
            found.setdefault(r.doc_id, []).extend(range(r.start, r.start + r.runs))
        assert {k: len(v) for k, v in found.items()} == {k: len(v) for k, v in later.items()}
        assert {k: set(v) for k, v in found.items()} == later
    kept = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    for doc, text, *_ in rows:
        w = WORD.findall(text or "")
        gone = {i + k for i in later.get(doc, ()) for k in range(20)}
        assert kept[doc].kept == " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (kept[doc].n_words, kept[doc].n_removed) == (len(w), len(gone))
    assert repeats.without_repeats(nothing).count() == 0


def test_repeats_with_odd_ids(spark):
    text = prose(random.Random(8), 40)
    docs = spark.createDataFrame([(2, text), (2, text), (None, text), (5, text)], "doc_id long, text string")
    kept = [(r.doc_id, r.n_removed) for r in repeats.without_repeats(docs).collect()]
    assert Counter(kept) == {(2, 0): 2, (None, 0): 1, (5, 40): 1}


def test_nodes_are_named_by_their_words():
    words = np.random.default_rng(5).integers(0, 2, 300)
    for depth in (1, 2, 5, 8, 20):
        names = repeats.node_names(words, depth)
        runs = [tuple(words[i:i + depth]) for i in range(len(words) - depth + 1)]
        assert len(names) == len(runs) and len(set(zip(names, runs))) == len(set(names)) == len(set(runs))


def test_packing_covers_every_token_once(spark, docs, rows, nothing):
    pieces = packing.staged(packing.tokenized_pieces(docs.unionAll(docs), max_tokens=256, keep_ids=True), "t")
    packed = packing.pack_pieces(pieces, 256, 256, 256 ** 2, shard_pieces=40)
    places = packed.collect()
    assert len(places) == pieces.count()
    enc = packing.encoding(packing.default_ranks_file())
    for doc, text, *_ in rows:
        mine = sorted([p for p in places if p.doc_id == doc], key=lambda p: p.piece)[::2]
        ids = [t for p in mine for t in p.ids]
        assert ids[-1] == 2 and enc.decode(ids[:-1]) == (text or "")
        assert all(p.length == 256 for p in mine[1:])
    for s in packing.training_sequences(packed).collect():
        assert len(s.ids) <= 256 and s.piece_offsets[0] == 0
    ends = Counter()
    for p in sorted(places, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    tokens = sum(p.length for p in places)
    assert len(ends) <= -(-tokens // 256) + -(-len(places) // 40) + 1  # at most one partly filled for each shard
    assert packing.pack_documents(nothing).count() == 0


def test_marks_inside_texts(spark):
    from tokenizers import Tokenizer

    text = "one<|endoftext|>two <|endoftext|> three"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    t = Tokenizer.from_file(packing.default_ranks_file().replace(".tiktoken", ".json"))
    read, plain = (packing.tokenized_pieces(docs, keep_ids=True, read_marks=marks).first().ids for marks in (True, False))
    assert read == [*t.encode(text, add_special_tokens=False).ids, 2]
    t.encode_special_tokens = True
    assert plain == [*t.encode(text, add_special_tokens=False).ids, 2]


def test_packed_documents_keep_their_tokens(docs):
    import zlib

    places = packing.pack_documents(docs).collect()
    assert all(len(p.ids) == p.length and zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32 for p in places)


def test_token_ids_equal_the_tokenizer_file():
    import os

    from tokenizers import Tokenizer
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    enc = packing.encoding(packing.default_ranks_file())
    for text in ["", "  two  spaces \n\n", "it's 'south 12,000 été 😀 x", "<|endoftext|> a"]:
        assert enc.encode_ordinary(text) == t.encode(text, add_special_tokens=False).ids


def test_best_fit_respects_every_capacity():
    lengths = np.array([50, 50, 40, 30, 20, 10, 10, 90])
    bins, _ = packing.best_fit(lengths, (100, 2, 10_000))
    assert max(Counter(bins.tolist()).values()) <= 2
    assert all(lengths[bins == b].sum() <= 100 for b in set(bins.tolist()))


def test_mixing_meets_its_targets(spark, docs, rows, nothing):
    rng = random.Random(5)
    many = spark.createDataFrame([(k, prose(rng, rng.randint(0, 60)), "en", f"s{k % 3}", 0, "x")
                                  for k in range(900)], SCHEMA)
    mixed = mixing.mix(many)
    first = sorted(map(tuple, mixed.collect()))
    assert first == sorted(map(tuple, mixing.mix(many.repartition(7)).collect()))
    per = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                      F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 60 for r in per)
    assert mixed.agg(F.max("copies")).first()[0] <= 3
    assert mixing.mix(docs).count() == len(rows) and mixing.mix(nothing).count() == 0
    again = mixing.mixed_documents(docs)
    assert again.columns == docs.columns and again.where("source is null").count() > 0


def test_targets_share_what_the_limit_frees(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500)], "source string, source_size long")
    t = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert t["a"] == 30 and t["b"] == pytest.approx(1480 * 2 / 3) and t[None] == pytest.approx(1480 / 3)


def test_language_models_tell_alphabets_apart(spark, nothing):
    rng = random.Random(1)
    word = {"aa": "abcdeio", "bb": "klmnou"}
    rows = [(k, " ".join("".join(rng.choices(word[g], k=5)) for _ in range(40)), g, "s", 0, "x")
            for k in range(200) for g in [("aa", "bb")[k % 2]]]
    model = languages.train(spark.createDataFrame(rows[:100], SCHEMA))
    odd = [(900, None, "aa", "s", 0, "x"), (901, "12 34 !", "aa", "s", 0, "x"), (902, "щщщ жжж ъъъ" * 20, "aa", "s", 0, "x")]
    found = {r.doc_id: r for r in languages.identify(spark.createDataFrame(rows + odd, SCHEMA), model).collect()}
    assert all(found[r[0]].lang_pred == r[2] and not found[r[0]].rejected for r in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].rejected
    empty = languages.identify(spark.createDataFrame(odd, SCHEMA), languages.train(nothing))
    assert {r.lang_pred for r in empty.collect()} == {"und"}


def test_kneser_ney_probabilities_sum_to_one(spark):
    made = spark.createDataFrame([("abcab abba cab", "aa")], "text string, lang string")
    codes = np.unique(languages.letter_grams(["abcab abba cab"])[0])
    for whole_grams in (1_000_000, 3):  # 3: few n-grams are stored
        m = languages.train(made, whole_grams).models[0]
        for code in codes:
            context = np.uint64(code >> np.uint64(16) << np.uint64(16))
            assert m.probability(context | np.arange(1 << 16, dtype=np.uint64)).sum() == pytest.approx(1)


def letters_text(rng, letters, n=60):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


def test_a_language_is_judged_by_its_own_documents(spark):
    # The second language comes last and has far more letters to choose from.
    rng = random.Random(6)
    many = "".join(map(chr, range(0x4E00, 0x4E00 + 60)))
    rows = [(k, letters_text(rng, "ab"), "aa") for k in range(2100)]
    rows += [(k, letters_text(rng, many, 400), "zz") for k in range(2100, 2125)]
    made = staged(spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1), "test-rows")
    new = spark.createDataFrame([(k, letters_text(rng, many, 400)) for k in range(9)], "doc_id long, text string")
    model = languages.train(made)
    assert languages.identify(made, model).where("rejected").count() == 0
    assert {(r.lang_pred, r.rejected) for r in languages.identify(new, model).collect()} == {("zz", False)}


def test_a_small_language_keeps_its_share_of_the_model(spark):
    rng = random.Random(7)
    rows = [(letters_text(rng, "abcdefghij", 400), "aa") for _ in range(40)] + [("klm nop klm", "bb")]
    model = languages.train(spark.createDataFrame(rows, "text string, lang string"), whole_grams=50)
    assert model.languages == ["aa", "bb"]
    assert len(model.models[1].grams[4].keys) == len(np.unique(languages.letter_grams(["klm nop klm"])[0]))
    assert 0 < len(model.models[0].grams[4].keys) <= 1000


def test_surrogates_keep_form_and_identity(spark, docs, nothing):
    texts = ["Write to Ann.Lee@mail.example.com or ann.lee@mail.example.com, +1 (626) 555-5759, 10.1.2.3.",
             "Call (626) 555-5759; card 4111 1111 1111 1111; Mr. John Smith and Mrs. Smith.",
             'ann.lee@mail.example.com token = "5d190bd7c06284de91015a36974748794293dd8a"']
    made = spark.createDataFrame([(k, t, "en", "s", 0, "x") for k, t in enumerate(texts)], SCHEMA)
    a, b, c = [r.text for r in surrogates.replace_entities(made, "key").orderBy("doc_id").collect()]
    old = "ann.lee@|555-5759|10\\.1\\.2\\.3|4111 1111|John|Smith|5d190bd7"
    assert not re.search(old, "\n".join([a, b, c]), re.I)
    mail = re.findall(r"\S+@\S+\w", a)
    assert mail[0].lower() == mail[1].rstrip(",") and mail[1] in c
    phone = re.search(r"\+1 (\(\d{3}\) \d{3}-\d{4})", a)[1]
    assert phone in b
    assert surrogates.luhn(re.sub(r"\D", "", re.search(r"card ([\d ]+\d)", b)[1]))
    name = re.search(r"Mr\. (\w+) (\w+) and Mrs\. (\w+)\.", b)
    assert name[2] == name[3] and name[1] in surrogates.GIVEN["latin", "m"]
    assert sorted(map(str, surrogates.replace_entities(docs, "key").collect())) == sorted(map(str, docs.collect()))
    assert surrogates.replace_entities(nothing, "key").count() == 0


def test_surrogates_of_different_values_differ(spark):
    assert len({surrogates.permute(k, 1000, b"k", "t") for k in range(1000)}) == 1000
    # So many surnames that their syllables must collide.
    names = spark.range(6000).select(F.lit("surname|latin|m").alias("kind"),
                                     F.concat(F.lit("name"), "id").alias("value"))
    later = {r.value: r.attempt for r in surrogates.assign(names, b"k").collect()}
    new = {surrogates.surrogate("surname|latin|m", f"name{k}", b"k", later.get(f"name{k}", 0)) for k in range(6000)}
    assert later and len(new) == 6000


def test_surnames_suffice_for_a_large_corpus(spark):
    names = spark.range(200_000).select(F.lit("surname|latin|m").alias("kind"),
                                        F.concat(F.lit("name"), "id").alias("value"))
    later = {r.value: r.attempt for r in surrogates.assign(names, b"k").collect()}
    values = [f"name{k}" for k in range(200_000)]
    assert len({surrogates.surrogate("surname|latin|m", v, b"k", later.get(v, 0)) for v in values}) == len(values)


def test_numbers_after_a_word_that_ends_in_digits():
    found = {text: [(k, text[a:b]) for a, b, k, _ in surrogates.find_entities(text)] for text in [
        "server v2 192.168.1.1", "Room B12 (555) 123-4567", "order x10.0.0.1"]}
    assert list(found.values()) == [[("ip", "192.168.1.1")], [("phone", "(555) 123-4567")], []]


def test_people_are_found_by_name_or_title():
    # Made-up people.
    for text, names in {
            "Robert Miller met Dr. Priya Patel.": ["Robert", "Miller", "Priya", "Patel"],
            "Prof. Zorbo Quuxley and Herr Dr. Schmidt": ["Zorbo", "Quuxley", "Schmidt"],
            "Robert J. Miller, Maria de la Cruz": ["Robert", "Miller", "Maria", "Cruz"],
            "Łukasz Żak, Γιώργος Παππάς": ["Łukasz", "Żak", "Γιώργος", "Παππάς"],
            "The Apache License": []}.items():
        assert [text[a:b] for a, b, _, _ in surrogates.find_entities(text)] == names


def test_toxicity_finds_held_out_texts(spark, docs, nothing):
    rng = random.Random(2)
    bad = ["grumblesnout", "wobblefool", "snarkweasel"]
    rows = []
    for k in range(600):
        w = prose(rng, 60).split()
        if k % 3 == 0:
            for _ in range(3):
                w.insert(rng.randrange(60), rng.choice(bad))
        rows.append((k, " ".join(w), int(k % 3 == 0)))
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score(made, toxicity.train(made.where("doc_id < 400"))).where("doc_id >= 400").collect()
    assert np.mean([r.predicted == int(r.doc_id % 3 == 0) for r in found]) > 0.95
    plain = toxicity.train(nothing.withColumn("toxic", F.lit(1)))
    assert toxicity.score(docs, plain).agg(F.sum("predicted")).first()[0] == 0


def test_quality_rules_match_plain_counts(docs, rows, nothing):
    found = {r.doc_id: r for r in quality.judge(docs, docs.limit(5), buckets=256).collect()}
    for doc, text, *_ in rows:
        text = text or ""
        w = WORD.findall(text)
        runs = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        covered = {j for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = found[doc]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
    assert quality.judge(nothing, nothing, buckets=256).count() == 0


def test_quality_ratio_drops_what_trusted_texts_lack(spark):
    rng = random.Random(4)
    rows = [(k, prose(rng, 80) if k % 4 else " ".join(w + " ###" for w in prose(rng, 80).split()))
            for k in range(400)]
    made = staged(spark.createDataFrame(rows, "doc_id long, text string"), "test-rows")
    kept = quality.judge(made, made.where("doc_id % 4 = 1"), buckets=256).where("kept").select("doc_id").collect()
    assert {r.doc_id for r in kept} == {k for k in range(400) if k % 4}


def test_chat_windows_read_back(spark):
    turns = [(1, k, r, t) for k, (r, t) in enumerate(
        [("system", "be <|turn|> kind"), ("user", "a <\\| b <|end|>\n x<"), ("assistant", "|ok <|\\| \\\\"),
         (None, None), ("assistant", "")] * 40)] + [(2, None, "user", "hi"), (2, 3, "assistant", "word " * 200)]
    made = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.training_windows(made, budget=60, history=20, segment_turns=16)
    for r in chat.conversation_digests(windows).collect():
        mine = [t for t in turns if t[0] == r.conv_id]
        text = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in mine)
        loss = "".join(t[3] or "" for t in mine if t[2] == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(mine), hashlib.sha256(text.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.training_windows(made.limit(0)).count() == 0


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 16))
    v = np.concatenate([base, base[:10], base + rng.normal(size=base.shape) * 0.12, base[:9] * 2])
    rows = [(k, [float(x) for x in np.float32(r)], int(k % 2)) for k, r in enumerate(v)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None),
             (904, [None] + [1.0] * 15, 0), (905, [], 0), (906, [1.0, 2.0], 0)]
    made = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in near_vectors.near_vectors(made, block_rows=8, min_shared=1, nearest=8).collect()}
    x = np.array([r[1] for r in rows[:-7]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(len(x)) % 2
    links = (x @ x.T >= 0.93) & (label[:, None] == label)
    assert len(found) == len(rows) and sum(found[k].n_links for k in range(len(x))) >= 0.9 * (links.sum() - len(x))
    assert all(found[k].n_links <= links[k].sum() - 1 for k in range(len(x)))
    assert all(found[k].n_links == 0 and found[k].kept for k in range(900, 907))
    assert near_vectors.near_vectors(made.limit(0)).count() == 0


def test_pipeline_runs_on_odd_rows(spark, docs, tmp_path):
    import corpus_pipeline

    docs.drop("later").write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() > 0 and packed.where("ids is null or size(ids) != length").count() == 0


def test_emoji_are_no_letters(docs, spark):
    model = languages.train(docs)
    rows = [(1, "\U0001F600 \U0001F600"), (2, "\U00010400 sun"), (3, "12 !")]
    found = languages.identify(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "en", 3: "und"}


def test_roles_keep_their_line_breaks(spark):
    turns = [(1, 0, "assis\ntant", "a"), (1, 1, "assistant", "b <|br|> c")]
    digest = chat.conversation_digests(chat.training_windows(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).first()
    assert digest.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in turns).encode()).hexdigest()
    assert digest.loss_sha256 == hashlib.sha256(b"b <|br|> c").hexdigest()


def test_pipeline_stages_allow_columns_of_any_name(spark, docs):
    import corpus_pipeline

    named = docs.select("*", *(F.lit(7).alias(c) for c in ("score", "rejected", "_n", "_source", "_id", "copies")))
    mixed = corpus_pipeline.mix_sources(spark, staged(named, "test-rows"), "")
    known = corpus_pipeline.keep_known_languages(spark, staged(named, "test-rows"), "")
    for kept in (mixed, known):
        assert kept.columns == named.columns and kept.where("score != 7 or _n != 7").isEmpty() and not kept.isEmpty()
