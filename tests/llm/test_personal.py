"""Personal data: the tagger's gradient, its held-out accuracy and the pattern rules."""

from __future__ import annotations

import random
import re
import time

import numpy as np

from partylake.llm import personal


def made_up(rng, n):
    """Invented texts with invented addresses and numbers."""
    word = lambda: "".join(rng.choice("abcdeforst") for _ in range(rng.randint(2, 9)))
    make = [lambda: f"{word()}.{rng.randint(1, 99)}@{word()}.example.com", lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
            lambda: f"+{rng.randint(1, 99)} ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}", lambda: str(rng.randint(1, 9999)), word]
    return [" ".join(rng.choice(make)() if rng.random() < 0.15 else word() for _ in range(60)) for _ in range(n)]


def test_patterns_and_digest_of_odd_texts(spark):
    # Invented addresses and numbers; the card number is a well-known test number.
    text = "ä a.b@c.example.com 1.2.3.4 1.2.3.256 4111 1111 1111 1111 4111111111111112 +1 (917) 555-2670 +12 34"
    want = [(k, text.index(v), text.index(v) + len(v)) for k, v in
            [("email", "a.b@c.example.com"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (917) 555-2670")]]
    got = personal.pattern_spans(text)
    assert got[:2] == want[:2] and want[3] in got
    df = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "9" * 30_000), (None, "x@")], "doc_id long, text string")
    rows = {r.doc_id: r.f for r in df.select("doc_id", personal.find_personal_data(df.text, personal.Tagger.new()).alias("f")).collect()}
    assert [tuple(s) for s in rows[1].base] == got and {tuple(s) for s in rows[1].base} <= {tuple(s) for s in rows[1].spans}
    assert all(rows[i].spans == [] for i in (2, 3, 4, None))
    assert personal.learn_tagger(df.limit(0)).spans(["a1"]) is not None


def test_matches_equal_plain_patterns_and_long_runs_take_linear_time():
    # Invented strings of the characters that the patterns look for.
    rng = random.Random(8)
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    for _ in range(20_000):
        text = "".join(rng.choice("a1..@_ ") for _ in range(rng.randint(0, 24)))
        for kind, pattern in plain.items():
            assert list(personal._matches(kind, text)) == [m.span() for m in re.finditer(pattern, text)], text
    began = time.monotonic()
    assert personal.pattern_spans("a" * 1_000_000 + " 1") == personal.pattern_spans("9" * 1_000_000) == []
    assert personal.pattern_spans("a" * 1_000_000 + "@b.example") == [("email", 0, 1_000_010)]
    assert time.monotonic() - began < 10


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    scores, moves, tags = rng.normal(size=(6, 3, 5)), rng.normal(size=(5, 5)), rng.integers(0, 5, (6, 3))

    def loss(scores, moves):
        ahead = scores[0]
        for now in scores[1:]:
            ahead = personal._log_sum(ahead[:, :, None] + moves, 1) + now
        n = np.arange(3)
        path = sum(scores[t, n, tags[t]] for t in range(6)) + sum(moves[tags[t - 1], tags[t]] for t in range(1, 6))
        return (personal._log_sum(ahead, 1) - path).sum()

    d_scores, d_moves = personal._crf_gradient(scores, moves, tags)
    for x, d in ((scores, d_scores), (moves, d_moves)):
        for at in list(np.ndindex(x.shape))[::7]:
            x[at] += 1e-5
            up = loss(scores, moves)
            x[at] -= 2e-5
            assert abs((up - loss(scores, moves)) / 2e-5 - d[at]) < 1e-5
            x[at] += 1e-5


def test_tagger_finds_held_out_and_national_numbers():
    rng = random.Random(5)
    seen, tags = (np.concatenate(x) for x in zip(*map(personal.examples, made_up(rng, 400))))
    tagger = personal.Tagger.new()
    tagger.train(seen, tags)
    texts = made_up(rng, 100)
    want = {(i, *s) for i, t in enumerate(texts) for s in personal.pattern_spans(t)}
    got = {(i, *s) for i, spans in enumerate(tagger.spans(texts)) for s in spans}
    assert len(want & got) / len(want | got) > 0.85
    local = "tofa rebas (917) 555-2670 dost carte"
    (base, spans), = personal.all_spans([local], tagger)
    assert base == [] and spans == [("phone", 11, 25)]


class Marked:
    """Tags the given parts of any text."""

    def __init__(self, *tags):
        self.tags = tags

    def spans(self, texts):
        return [[(kind, t.index(part), t.index(part) + len(part)) for kind, part in self.tags] for t in texts]


def added(text, *tags):
    (base, spans), = personal.all_spans([text], Marked(*tags))
    return [(kind, text[a:b]) for kind, a, b in spans if (kind, a, b) not in base]


def test_tagged_cards_and_addresses_that_the_patterns_lose():
    # Well-known test card numbers and invented addresses.
    one, two = "4111 1111 1111 1111", "5500 0000 0000 0004"
    assert added(f"pay {one} {two} now", ("card", f"{one} {two}")) == [("card", one), ("card", two)]
    assert added(f"pay {one} {two} now", ("card", "1111 5500")) == [("card", one), ("card", two)]
    assert added("pay 4111111111111111 5500000000000004 now") == [("card", "4111111111111111"), ("card", "5500000000000004")]
    assert added("pay 4111111111111111 5500000000000005", ("card", "4111111111111111 55")) == [("card", "4111111111111111")]
    assert added("no 70012 4111111111111111", ("card", "4111111111111111")) == [("card", "4111111111111111")]
    assert added("at 300.10.0.0.1 or 300.10.0.0.256", ("ip", "10.0.0.1"), ("ip", "10.0.0.256")) == [("ip", "10.0.0.1")]


def test_trained_tagger_finds_cards_side_by_side():
    # Invented words and numbers; every card number has a right check digit.
    rng = random.Random(6)

    def card():
        start = [rng.randint(1, 9) for _ in range(15)]
        return "".join(map(str, [*start, next(d for d in range(10) if personal._luhn([*start, d]))]))

    texts = [f"{a[:90]} {card()} {a[90:]}" for a in made_up(rng, 400)]
    tagger = personal.Tagger.new()
    tagger.train(*(np.concatenate(x) for x in zip(*map(personal.examples, texts))))
    pairs = [(card(), card()) for _ in range(20)]
    found = personal.all_spans([f"tofa rebas {a} {b} dost carte" for a, b in pairs], tagger)
    assert sum(spans == [("card", 11, 27), ("card", 28, 44)] for _, spans in found) >= 19


def test_examples_are_drawn_from_the_whole_text():
    # An invented address after many plain numbers.
    text = "tofa 12 " * 200 + "a.b@c.example.com " * 200
    seen, tags = personal.drawn_examples(text, 8)
    assert seen.shape == tags.shape == (8, personal.WINDOW) and tags.any() and not tags.all(1).any()
    assert (personal.drawn_examples(text, 8)[0] == seen).all()
    assert len(personal.drawn_examples(text, 10_000)[0]) == len(personal.examples(text)[0])


def test_raised_digits_are_no_digits():
    """Made-up numbers followed by the sign of a footnote, in places where the tagger finds something."""
    assert personal._digits("1²٣４") == [1]
    for sign in "¹²³٣४":
        for text in (f"(273) 555-1543{sign}", f"4111 1111 1111 1111{sign}", f"1.2.3.4{sign}"):
            for kind in personal.KINDS:
                assert personal._plausible(kind, text) is False
            personal._additions(text, [(k, 0, len(text)) for k in personal.KINDS], [])
