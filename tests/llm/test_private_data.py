"""Personal data: patterns against plain regular expressions, and the learned additions.

All addresses, numbers and cards are made up for the tests.
"""

from __future__ import annotations

import re
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from keelson.llm import private_data as pii


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and pii.luhn(digits(s))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
]
PIECES = ["a", "é", "@", ".", "-", " ", "+", "(", ")", "1", "23", "4111111111111111", "10.0.0.1", "256", "me@x.org", "\n", "007"]


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_patterns_find_the_leftmost_matches(text):
    expected = [(kind, *m.span()) for kind, pattern, valid in PATTERNS for m in re.finditer(pattern, text) if valid(m[0])]
    assert pii.pattern_spans(text) == expected


def test_long_runs_take_linear_time():
    for run in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "+1" * 100_000, "a@" * 100_000, "1 " * 100_000):
        pii.pattern_spans(run)
    for run in ("a[.]b@" * 30_000, "a dot " * 30_000, "1[.]" * 30_000, "a at b dot " * 20_000):
        pii.islands(run)


def test_numbers_of_any_length():
    text = "0" * 5000 + "1.2.3.4 and 1.2.3." + "9" * 5000
    assert pii.pattern_spans(text) == [("ip", 0, 5007)]


def test_blocks_of_spans_give_the_same_segmentation(monkeypatch):
    weights = np.random.default_rng(2).normal(size=(len(pii.FEATURES), len(pii.KINDS)))
    text = "12 555-0188 7 a@b.c (3) " * 20
    whole = pii.best_segmentation(text, weights)
    monkeypatch.setattr(pii, "_SCORED", 3)
    assert whole and pii.best_segmentation(text, weights) == whole


def segmentations(lattice, scores, at=0):
    """Every way to cover an island from boundary ``at`` on, with its score."""
    if at == len(lattice.bounds) - 1:
        yield 0.0, []
        return
    for total, rest in segmentations(lattice, scores, at + 1):
        yield total, rest
    for s, (i, j) in enumerate(lattice.spans):
        if i == at:
            for (total, rest), kind in product(list(segmentations(lattice, scores, j)), range(len(pii.KINDS))):
                yield total + scores[s, kind], [(s, kind), *rest]


def test_dynamic_programs_equal_all_segmentations():
    weights = np.random.default_rng(1).normal(size=(len(pii.FEATURES), len(pii.KINDS)))
    lattice = pii.Lattice.of("+1 (2) a@b.c")
    scores = lattice.features @ weights
    ways = list(segmentations(lattice, scores))
    best = max(ways, key=lambda w: w[0])[1]
    assert pii.best_segmentation("+1 (2) a@b.c", weights) == [
        (pii.KINDS[k], lattice.bounds[lattice.spans[s][0]], lattice.bounds[lattice.spans[s][1]]) for s, k in best]
    weight = np.exp([w for w, _ in ways])
    share = [sum(x for x, (_, way) in zip(weight, ways) if any(s == t for t, _ in way)) / weight.sum()
             for s in range(len(lattice.spans))]
    np.testing.assert_allclose(lattice.shares(np.logaddexp.reduce(scores, axis=1)), share)


def test_learned_spans_add_to_the_patterns(documents):
    rows = [(i, f"call +1 ({200 + i}) 555-{1000 + 7 * i} or mail user.{i}@mail{i}.example.com from 10.2.{i}.4 at {i} or v2.{i}, "
                f"key a{i}b{i}c9, on 2024-01-{i % 28 + 1:02d}") for i in range(150)]
    odd = [(500, None), (501, ""), (502, "ring (212) 555-0188 now"), (503, "room 12, 2024-05-06, v2.0, 3.14"),
           (504, "words " * 100_000 + "me@x.org"), (505, "x@" * 20_000)]
    others = {"anna [at] example [dot] com": "email", "Jo.Ann(at)mail.example.org": "email", "bob at example dot com": "email",
              "eve7@example[.]net": "email", "2001:db8::8a2e:370:7334": "ip", "fe80::1:2": "ip", "10[.]1[.]2[.]3": "ip"}
    odd += [(600 + k, f"write to {form}, or wait at home: 10:30:45, std::max") for k, form in enumerate(others)]
    weights = pii.learned_weights(documents(rows))
    out = {r.doc_id: r.spans for r in pii.private_spans(documents([*rows, *odd]), weights).collect()}
    for i, text in rows:
        standard = [(s.kind, s.start, s.end) for s in out[i] if s.standard]
        assert standard == pii.pattern_spans(text) and len(standard) == len(out[i]) == 3
    assert [(s.kind, s.start, s.end, s.standard) for s in out[502]] == [("phone", 5, 19, False)]
    for k, (form, kind) in enumerate(others.items()):
        assert [(s.kind, s.start, s.end, s.standard) for s in out[600 + k]] == [(kind, 9, 9 + len(form), False)], form
    assert [out[i] for i in (500, 501, 503)] == [[], [], []]
    assert [(s.kind, s.start) for s in out[504]] == [("email", 600_000)]


def test_nothing_to_learn_from(documents):
    weights = pii.learned_weights(documents([(1, "no numbers"), (2, None)]))
    assert [r.spans for r in pii.private_spans(documents([(3, "12 or 555 0188")]), weights).collect()] == [[]]
    assert pii.private_spans(documents([]), weights).count() == 0
