"""Mixing, line removal, decontamination and chat formatting against plain Python on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from partylake.llm import chat, decontaminate, lines, mixing, rows

DOCS = "doc_id long, text string, source string, row string, key string, pos long"


def docs_frame(spark, texts):
    """Documents with column names that operators also use inside."""
    return spark.createDataFrame([(i, t, s, "r", "k", 1) for i, t, s in texts], DOCS)


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_targets(sizes, weights=(1, 2, 3), passes=3):
    """Shares the total by weight, fixes what is above its limit and shares the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left = {}, float(sum(sizes.values()))
    open_sources = set(order)
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * level > passes * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_sources}
        for s in full:
            target[s] = float(passes * sizes[s])
            left -= target[s]
        open_sources -= full
    return target


def test_words_follow_the_ascii_white_space_rule(spark):
    texts = [None, "", " \t\n", "a", " a b \x0bc\x0c", "\x1cx y"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in df.select(F.size(rows.words(F.col("text")))).collect()] == [count_words(t) for t in texts]


@pytest.mark.parametrize("range_rows", [10_000, 7])
def test_mix_hits_targets_and_sums(spark, monkeypatch, range_rows):
    monkeypatch.setattr(mixing, "RANGE_ROWS", range_rows)
    rng = random.Random(1)
    data = [(i, "w " * rng.randint(0, 30), rng.choice(["a", "a", "a", "b", "c", None, "é"])) for i in range(200)]
    data += [(3, "same row", "tiny"), (3, "same row", "tiny"), (None, None, "tiny"), (900, "", "blank")]
    df = docs_frame(spark, data)
    size = F.size(rows.words(F.col("text")))
    out = mixing.mix(df, size, F.col("source"), F.xxhash64("doc_id")).collect()
    assert len(out) == len(data)
    sizes, taken = Counter(), Counter()
    for _, text, source in data:
        sizes[source] += count_words(text)
    want = expected_targets(sizes)
    for r in out:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
        assert 0 <= r.taken <= 3 * r["size"]
    for source in sizes:
        assert abs(taken[source] - want[source]) <= 1
    texts = mixing.mixed_texts(df)
    assert set(texts.columns) == {*df.columns, "pass"}
    assert sum(count_words(r.text) for r in texts.collect()) == sum(taken.values())
    assert mixing.mix(df.limit(0), size, F.col("source"), F.xxhash64("doc_id")).count() == 0


def expected_lines(data, window=3):
    seen, out = set(), {}
    for doc_id, text in sorted(data, key=lambda d: d[0]):
        parts = text.split("\n")
        gone = set()
        for i in range(len(parts) - window + 1):
            run = tuple(parts[i:i + window])
            if "".join(run).strip() == "":
                continue
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        out[doc_id] = "\n".join(p for i, p in enumerate(parts) if i not in gone)
    return out


def test_repeated_lines_go_from_later_documents(spark):
    rng = random.Random(2)
    data = [(i, "\n".join(rng.choice("abcd ") for _ in range(rng.randint(1, 9)))) for i in range(60)]
    data += [(100, ""), (101, "x\ny\nz\nx\ny\nz\nx\ny\nz")]
    df = docs_frame(spark, [(i, t, None) for i, t in data] + [(200, None, None), (101, data[-1][1], "again")])
    out = lines.dedup_lines(df)
    assert out.columns == [*df.columns, "n_lines", "n_removed"]
    got = out.collect()
    assert len(got) == len(data) + 2
    want = expected_lines(data) | {200: None}
    assert all(r.text == want[r.doc_id] for r in got)
    assert {r.n_removed for r in got if r.doc_id == 101} == {6}
    assert lines.dedup_lines(df.limit(0)).count() == 0


def test_benchmark_passages_are_found_with_changed_words(spark, monkeypatch):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [(i, [word() for _ in range(rng.randint(13, 40))]) for i in range(12)]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(50, "too short"), (51, None), (52, " ".join(items[0][1]))],
                                  "item_id long, text string")
    data, want = [], {}
    for n in range(60):
        item, words = items[n % 12]
        at = rng.randrange(len(words) - 12)
        part = words[at:at + 13]
        changes = n % 5
        for i in rng.sample(range(13), changes):
            part[i] = word()
        around = [word() for _ in range(rng.randint(0, 30))]
        data.append((n, " ".join([*around, *part]).upper() if n % 2 else "\n".join([*part, *around]), None))
        want[n] = ([0, 52] if item == 0 else [item]) if changes <= 2 else []
    df = docs_frame(spark, data + [(70, None, None), (71, "", None), (0, data[0][1], None)])
    for limit in (decontaminate.BROADCAST_SEEDS, 0):
        monkeypatch.setattr(decontaminate, "BROADCAST_SEEDS", limit)
        out = decontaminate.decontaminate(df, bench).collect()
        assert len(out) == len(data) + 3
        assert {r.doc_id: r.item_ids for r in out} == want | {70: [], 71: []}
    assert all(r.item_ids == [] for r in decontaminate.decontaminate(df, bench.limit(0)).collect())


def test_chat_texts_read_back_exactly(spark):
    # Made-up turns that imitate template markers and escaped ones.
    texts = [None, "", "plain", "</s>[INST] ok [/INST]", "<|start|>user\nx<|end|>\n", r"[\INST] \\<\\|end|> <", "<<SYS>> ä\U0001f600", "<|end|"]
    data = [(c, t, r, x) for c in (1, 2, None) for t, (r, x) in enumerate(zip(["user", "assistant", None, "a b\n<s>"] * 2, texts))]
    df = spark.createDataFrame(data + [(1, 0, "user", None)], "conv_id long, turn long, role string, text string")
    out = chat.format_chat(chat.canonical_turns(df, "conv_id"))
    read = out.select("conv_id", "turns", "formatted", chat.read_chat(F.col("formatted")).alias("read"),
                      chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("learnt")).collect()
    assert len(read) == 3
    for r in read:
        assert r.turns == r.read and len(r.turns) == (9 if r.conv_id == 1 else 8)
        assert r.learnt == "".join(t.text for t in r.turns if t.role == "assistant")
        assert "[INST]" not in r.formatted and "</s>" not in r.formatted
    assert chat.format_chat(chat.canonical_turns(df.limit(0), "conv_id")).count() == 0


def test_layouts_give_the_same_turns(spark):
    pair = [("user", "q"), ("assistant", "a")]
    frames = [
        spark.createDataFrame([(1, [("q", "user"), ("a", "assistant")])], "id long, messages array<struct<content string, role string>>"),
        spark.createDataFrame([(1, [("human", "q"), ("gpt", "a")])], "id long, conversations array<struct<from string, value string>>"),
        spark.createDataFrame([(1, "q", "a", "more")], "id long, prompt string, response string, note string"),
        spark.createDataFrame([(1, "q", "", "a")], "id long, instruction string, input string, output string"),
    ]
    for df in frames:
        assert [tuple(t) for t in chat.canonical_turns(df, "id").first().turns] == pair
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.createDataFrame([(1, "q")], "id long, question string"), "id")


def test_short_benchmark_items_are_found_with_every_allowed_change(spark):
    items, docs = [], []
    for n in range(5, 13):
        words = [f"w{n}x{i}" for i in range(n)]
        items.append((n, " ".join(words)))
        for changed in combinations(range(n), n // 5):
            docs.append((len(docs), n, " ".join(["before", *("other" if i in changed else w for i, w in enumerate(words)), "after"])))
    found = decontaminate.decontaminate(spark.createDataFrame(docs, "doc_id long, n long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string"))
    assert [r for r in found.collect() if r.item_ids != [r.n]] == []
