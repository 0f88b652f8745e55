"""Small hand-built cases with known answers (all rows made up for the test)."""

from decimal import Decimal

from pyspark.sql import functions as F

from keyledger.plans import abbreviations as ab
from keyledger.plans import greetings as gr
from keyledger.plans import order_windows as ow
from keyledger.plans import orders as od
from keyledger.plans import words as wd
from tests.tables import T0, at, epoch_ms, local_at_minus6, order, write_log


def _word(p, o, ms, key, word):
    return {"msg_partition": p, "msg_offset": o, "record_ts": at(ms), "msg_key": key,
            "word": word}


def _starts(df, key_col="msg_key"):
    return sorted((epoch_ms(r.window_start) - epoch_ms(T0), r.word_count)
                  for r in df.collect())


def test_sliding_windows_both_ends_inclusive(spark, tmp_dir):
    # five records 1 s apart at 10..14 s after a 5 s-aligned origin
    rows = [_word(0, i, 10_000 + 1000 * i, "A", "Apple") for i in range(5)]
    write_log(spark, tmp_dir, "word_msgs", rows)
    got = _starts(wd.words_sliding_counts(spark, tmp_dir, diff_ms=3000))
    assert got == [(7000, 1), (8000, 2), (9000, 3), (10000, 4), (10001, 3), (11000, 4),
                   (11001, 3), (12001, 2), (13001, 1)]


def test_sliding_windows_across_buckets_and_duplicate_times(spark, tmp_dir):
    # records straddling the operator's internal bucket boundary; equal times merge
    import random
    rnd = random.Random(7)
    times = sorted(rnd.randrange(0, 400_000) for _ in range(60)) + [120_000, 120_000]
    rows = [_word(0, i, t, "K" if i % 3 else "L", "w") for i, t in enumerate(times)]
    write_log(spark, tmp_dir, "word_msgs", rows)
    got = {(r.msg_key, epoch_ms(r.window_start)): r.word_count
           for r in wd.words_sliding_counts(spark, tmp_dir, diff_ms=5000).collect()}
    expected = {}
    for key in ("K", "L"):
        ts = [epoch_ms(at(t)) for i, t in enumerate(times) if ("K" if i % 3 else "L") == key]
        for s in {t - 5000 for t in ts} | {t + 1 for t in ts}:
            n = sum(1 for t in ts if s <= t <= s + 5000)
            if n:
                expected[(key, s)] = n
    assert got == expected


def test_hopping_windows(spark, tmp_dir):
    rows = [_word(0, i, 30_000 + 1000 * i, "A", "x") for i in range(5)]
    # origin is a multiple of 3 s since the epoch, so starts are relative to it
    assert epoch_ms(T0) % 3000 == 0
    write_log(spark, tmp_dir, "word_msgs", rows)
    assert _starts(wd.words_hopping_counts(spark, tmp_dir)) == [(27000, 2), (30000, 5),
                                                                 (33000, 2)]


def test_asof_join_sees_table_at_event_time(spark, tmp_dir):
    descs = [{"msg_partition": 0, "msg_offset": 1, "record_ts": at(2000), "msg_key": "K",
              "description": "x"},
             {"msg_partition": 0, "msg_offset": 2, "record_ts": at(3000), "msg_key": "K",
              "description": None},
             {"msg_partition": 0, "msg_offset": 3, "record_ts": at(5000), "msg_key": "K",
              "description": "y"}]
    abbrs = [{"msg_partition": 0, "msg_offset": 10 + i, "record_ts": at(t), "msg_key": "K",
              "abbreviation": f"a{t}"} for i, t in enumerate([1000, 2000, 4000, 6000])]
    write_log(spark, tmp_dir, "descriptions", descs)
    write_log(spark, tmp_dir, "abbreviations", abbrs)
    left = {r.abbreviation: r.description for r in ab.abbrev_asof_join_left(spark, tmp_dir)
            .collect()}
    assert left == {"a1000": None, "a2000": "x", "a4000": None, "a6000": "y"}
    inner = {r.abbreviation for r in ab.abbrev_asof_join_inner(spark, tmp_dir).collect()}
    assert inner == {"a2000", "a6000"}


def test_interval_join_bounds_and_outer_rows(spark, tmp_dir):
    abbrs = [{"msg_partition": 0, "msg_offset": i, "record_ts": at(0), "msg_key": k,
              "abbreviation": k.lower()} for i, k in enumerate("ABC")]
    descs = [{"msg_partition": 0, "msg_offset": 1, "record_ts": at(5000), "msg_key": "A",
              "description": "exactly 5 s"},
             {"msg_partition": 0, "msg_offset": 2, "record_ts": at(5001), "msg_key": "B",
              "description": "5.001 s"},
             {"msg_partition": 0, "msg_offset": 3, "record_ts": at(100), "msg_key": "E",
              "description": "no partner"}]
    write_log(spark, tmp_dir, "abbreviations", abbrs)
    write_log(spark, tmp_dir, "descriptions", descs)
    inner = [(r.msg_key, r.description) for r in
             ab.abbrev_interval_join_inner(spark, tmp_dir).collect()]
    assert inner == [("A", "exactly 5 s")]
    left = ab.abbrev_interval_join_left(spark, tmp_dir).collect()
    assert sorted(r.msg_key for r in left) == ["A", "B", "C"]
    outer = ab.abbrev_interval_join_outer(spark, tmp_dir).collect()
    assert sorted(r.msg_key for r in outer) == ["A", "B", "B", "C", "E"]
    assert all(r.msg_key is not None for r in outer)


def test_table_join_changelog_deletes(spark, tmp_dir):
    abbrs = [{"msg_partition": 0, "msg_offset": 1, "record_ts": at(0), "msg_key": "K",
              "abbreviation": "k"},
             {"msg_partition": 0, "msg_offset": 2, "record_ts": at(3000), "msg_key": "K",
              "abbreviation": None}]
    descs = [{"msg_partition": 0, "msg_offset": 1, "record_ts": at(1000), "msg_key": "K",
              "description": "kay"}]
    write_log(spark, tmp_dir, "abbreviations", abbrs)
    write_log(spark, tmp_dir, "descriptions", descs)
    rows = sorted(ab.abbrev_table_join_changelog(spark, tmp_dir).collect(),
                  key=lambda r: r.msg_offset + (10 if r.side == "descriptions" else 0))
    got = [(r.side, r.abbreviation, r.description) for r in rows]
    assert sorted(got) == sorted([("abbreviations", None, None),
                                  ("descriptions", "k", "kay"),
                                  ("abbreviations", None, None)])


def test_threshold_is_strict_decimal(spark, tmp_dir):
    rows = [order(0, i, 1000 * i, amount=a) for i, a in enumerate(["9.99", "10.00", "10.01",
                                                                   None])]
    write_log(spark, tmp_dir, "order_events", rows)
    got = [r.final_amount for r in od.orders_over_ten(spark, tmp_dir).collect()]
    assert got == [Decimal("10.01")]


def test_branching_is_exact(spark, tmp_dir):
    types = ["GENERAL", "RESTAURANT", "general", " GENERAL", "RESTAURANT ", "CATERING", None]
    rows = [order(0, i, 1000 * i, otype=t, amount="20.00") for i, t in enumerate(types)]
    write_log(spark, tmp_dir, "order_events", rows + rows[:2])  # two redelivered copies
    got = sorted(r.branch for r in od.orders_branch_by_type(spark, tmp_dir).collect())
    assert got == ["general", "restaurant"]
    m = od.orders_flow_metrics(spark, tmp_dir).collect()[0]
    assert (m.records_read, m.records_distinct, m.above_threshold, m.general, m.restaurant,
            m.unmatched) == (9, 7, 7, 1, 1, 5)


def test_event_time_fallback_is_partition_time(spark, tmp_dir):
    rows = [
        order(0, 1, 1000, ordered_at=None),                       # first: own log time
        order(0, 2, 2000, ordered_at=local_at_minus6(50_000)),
        order(0, 3, 3000, ordered_at=None),                       # greatest before: 50 s
        order(0, 4, 4000, ordered_at=local_at_minus6(40_000)),
        order(0, 5, 5000, ordered_at=None),                       # still 50 s
        order(1, 1, 1500, ordered_at=local_at_minus6(7_000)),
        order(1, 2, 2500, ordered_at=None),                       # 7 s
    ]
    write_log(spark, tmp_dir, "order_events", rows)
    got = {(r.msg_partition, r.msg_offset): (epoch_ms(r.event_ts) - epoch_ms(T0), r.is_fallback)
           for r in od.orders_event_time(spark, tmp_dir).collect()}
    assert got == {(0, 1): (1000, True), (0, 2): (50_000, False), (0, 3): (50_000, True),
                   (0, 4): (40_000, False), (0, 5): (50_000, True), (1, 1): (7_000, False),
                   (1, 2): (7_000, True)}


def test_event_time_truncates_to_millis(spark, tmp_dir):
    import datetime as dt
    t = local_at_minus6(1000) + dt.timedelta(microseconds=999)
    write_log(spark, tmp_dir, "order_events", [order(0, 1, 1000, ordered_at=t)])
    r = od.orders_event_time(spark, tmp_dir).collect()[0]
    assert epoch_ms(r.event_ts) - epoch_ms(T0) == 1000


def test_late_orders_follow_type_stream_time(spark, tmp_dir):
    # arrivals (event seconds): 1, 25, 2, 3, 21, 45 in 15 s windows, 5 s grace
    secs = [1, 25, 2, 3, 21, 45]
    rows = [order(0, i, 1000 * i, ordered_at=local_at_minus6(1000 * s))
            for i, s in enumerate(secs)]
    write_log(spark, tmp_dir, "order_events", rows)
    counts = {epoch_ms(r.window_start) - epoch_ms(T0): r.order_count
              for r in ow.orders_window_count(spark, tmp_dir).collect()}
    # stream time reaches 25 s after the second order: [0,15) closes at 20 s,
    # so the orders at 2 s and 3 s are late
    assert counts == {0: 1, 15_000: 2, 45_000: 1}
    late = sorted(r.lateness_ms for r in ow.orders_late_report(spark, tmp_dir).collect())
    assert late == [22_000, 23_000]
    final = {epoch_ms(r.window_start) - epoch_ms(T0)
             for r in ow.orders_window_count_final(spark, tmp_dir).collect()}
    assert final == {0, 15_000}


def test_window_bounds_local_follow_daylight_saving(spark, tmp_dir):
    import datetime as dt
    # clocks in Chicago move from UTC-6 to UTC-5 at 2026-03-08 08:00 UTC
    base = dt.datetime(2026, 3, 8, 7, 59, 45, tzinfo=dt.timezone.utc)
    rows = [order(0, i, epoch_ms(base) - epoch_ms(T0) + 25_000 * i,
                  ordered_at=(base + dt.timedelta(seconds=25 * i) - dt.timedelta(hours=6))
                  .replace(tzinfo=None)) for i in range(2)]
    write_log(spark, tmp_dir, "order_events", rows)
    got = sorted((r.start_local, r.end_local) for r in
                 ow.orders_window_bounds_local(spark, tmp_dir).collect())
    # the first window ends exactly at the switch, which is 03:00 daylight time
    assert got == [(dt.datetime(2026, 3, 8, 1, 59, 45), dt.datetime(2026, 3, 8, 3, 0, 0)),
                   (dt.datetime(2026, 3, 8, 3, 0, 0), dt.datetime(2026, 3, 8, 3, 0, 15))]


def _greet(i, key, msg, topic="greetings"):
    return {"topic": topic, "msg_partition": 0, "msg_offset": i, "record_ts": at(1000 * i),
            "msg_key": key, "message": msg, "sent_at": None}


def test_greeting_transforms(spark, tmp_dir):
    msgs = ["A1B1C1", "Transient Error", "transient error", "Transient Error ", "señora",
            "¡Buenos días!", "SATURDAY", " Saturday", "", "Hey!", "  Hi everyone  ", None,
            "😀😀😀😀😀😀", "a  b", " x", " ", "ß"]
    rows = [_greet(i, "GM" if i % 4 else None, m) for i, m in enumerate(msgs)]
    rows += [_greet(i, "gm", m, "greetings_spanish") for i, m in enumerate(msgs[:3])]
    write_log(spark, tmp_dir, "greeting_msgs", rows + rows[:2])
    up = {(r.topic, r.msg_offset): r.message for r in
          gr.greetings_uppercase_job(spark, tmp_dir).collect()}
    assert "TRANSIENT ERROR" in up.values()            # only the exact poison drops
    assert up[("greetings", 5)] == "¡BUENOS DÍAS!"
    upper_all = {r.msg_offset: r.message for r in gr.greetings_message_upper(spark, tmp_dir)
                 .where("topic = 'greetings'").collect()}
    assert upper_all[16] == "SS" and upper_all[11] is None    # full case mapping; nulls stay
    assert all(v == v.upper() for v in up.values())
    suffix = {r.msg_offset: r.message for r in gr.suffixed_greetings(spark, tmp_dir)
              .where("topic = 'greetings'").collect()}
    assert 1 not in suffix and 2 not in suffix and suffix[3] == "Transient Error 2024"
    assert suffix[8] == "2024" and suffix[0] == "A1B1C12024"
    kept = {r.message for r in gr.greetings_min_length(spark, tmp_dir).collect()}
    assert "Hey!" not in kept and "  Hi everyone  " in kept and "😀😀😀😀😀😀" in kept
    sat = {r.message for r in gr.greetings_drop_saturday(spark, tmp_dir).collect()}
    assert "SATURDAY" not in sat and " Saturday" in sat and None in sat
    words = {}
    for r in gr.greetings_words(spark, tmp_dir).where("topic = 'greetings'").collect():
        words.setdefault(r.msg_offset, []).append((r.position, r.word))
    assert sorted(words[13]) == [(0, "a"), (1, ""), (2, "b")]
    assert sorted(words[14]) == [(0, ""), (1, "x")]
    assert 15 not in words and sorted(words[8]) == [(0, "")]
    chars = {}
    for r in gr.greetings_message_chars(spark, tmp_dir).where("topic = 'greetings'").collect():
        chars.setdefault(r.msg_offset, []).append((r.position, r.value))
    assert len(chars[12]) == 6 and chars[12][0][1] == "😀month"
    assert chars[8] == [(0, "month")]
    merged = gr.greetings_merge_topics(spark, tmp_dir)
    assert merged.count() == len(rows)


def test_word_aggregates(spark, tmp_dir):
    rows = [_word(0, 1, 1000, "A", "Apple"), _word(0, 2, 2000, "A", "Alligator"),
            _word(1, 1, 2000, "A", "Ambulance"), _word(0, 3, 3000, "A", None),
            _word(0, 4, 4000, "B", "Bus"), _word(0, 5, 5000, "B", "Baby"),
            _word(0, 6, 6000, None, "cBus"), _word(0, 7, 7000, "C", "Cat"),
            _word(0, 8, 8000, "D", "Dog"), _word(0, 9, 9000, "D", "Dog")]
    write_log(spark, tmp_dir, "word_msgs", rows + rows[:1])
    red = {r.msg_key: r.reduced for r in wd.words_reduce_concat(spark, tmp_dir).collect()}
    assert red == {"A": "APPLE-ALLIGATOR-AMBULANCE", "B": "BUS-BABY", "C": "Cat",
                   "D": "DOG-DOG"}
    lists = {r.msg_key: r.value_list for r in wd.words_aggregate_list(spark, tmp_dir).collect()}
    assert lists["A"] == ["Apple", "Alligator", "Ambulance"]
    sets = {r.msg_key: (r.value_set, r.running_count) for r in
            wd.words_aggregate_set(spark, tmp_dir).collect()}
    assert sets["D"] == (["Dog"], 2)
    by_value = {r.word: r.word_count for r in wd.words_count_by_value(spark, tmp_dir).collect()}
    assert by_value["cBus"] == 1 and by_value["Dog"] == 2
    snap = {r.msg_key: r.word for r in wd.words_snapshot(spark, tmp_dir).collect()}
    assert "A" not in snap and snap["B"] == "Baby"
    run = {(r.msg_partition, r.msg_offset): r.running_count for r in
           wd.words_running_count(spark, tmp_dir).collect()}
    assert run[(0, 2)] == 2 and run[(1, 1)] == 3


def test_filtered_table_deletes_on_short_update(spark, tmp_dir):
    rows = [_word(0, 1, 1000, "A", "Apple"), _word(0, 2, 2000, "A", "Ax"),
            _word(0, 3, 3000, "B", "Bus")]
    write_log(spark, tmp_dir, "word_msgs", rows)
    assert {r.msg_key for r in wd.words_filter_snapshot(spark, tmp_dir).collect()} == {"B"}
    log = {r.msg_offset: r.word_out for r in wd.words_table_job(spark, tmp_dir).collect()}
    assert log == {1: "APPLE", 2: None, 3: "BUS"}
