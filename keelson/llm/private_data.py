"""Personal data in texts, by fixed patterns and a semi-Markov conditional random field.

Patterns find addresses, numbers and phone calls written in their standard form, and what
they find always stays. The random field adds what is written differently, such as a phone
number without its plus sign, an address with its signs spelled out ("[at]", "dot") or an
IPv6 address. It scores whole spans (how many digits they have, whether the
check digit is right, how they are separated) rather than single characters, and dynamic
programming over all spans of bounded length chooses boundaries and kinds together.

It learns from the patterns' own findings in a bounded sample of the corpus and from
rewritten copies of them. Only words with a digit or @ and spelled-out addresses can belong
to a span, so the text between such islands is never searched.
"""

from __future__ import annotations

import bisect
import ipaddress
import itertools
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.sampling import bounded_sample

KINDS = ["email", "ip", "card", "phone"]
LONGEST = 17  # tokens in a span
_SCORED = 4096  # spans scored at once
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|.", re.DOTALL)
_DIGITS = re.compile(r"[0-9]+")
_CHARACTERS = re.compile(r"[A-Za-z0-9 @._%+()/-]+")  # that any form of any kind uses
_DATE = re.compile(r"[0-9]{1,4}([-./])[0-9]{1,2}\1[0-9]{1,4}")
_DOT = r"(?: ?[\[({<](?:dot|\.)[\])}>] ?| dot )"  # spelled out or in brackets
_NAME, _HOST = r"[a-z0-9_%+-]++", r"[a-z0-9-]++"
_SPELLED_EMAIL = re.compile(
    rf"(?<![\w.%+-]){_NAME}(?:(?:\.|{_DOT}){_NAME}){{0,4}}"
    rf"(?: ?[\[({{<]at[\])}}>] ?{_HOST}(?:(?:\.|{_DOT}){_HOST}){{1,6}}|(?: at |@){_HOST}(?:{_DOT}{_HOST}){{1,6}})", re.IGNORECASE | re.ASCII)
_SPELLED_IP = re.compile(rf"(?<![\w.])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?!\w)", re.IGNORECASE)
_SPELLED = re.compile(r"[\[({<](?:at|dot|\.)[\])}>]| dot ", re.IGNORECASE)  # in all spelled-out forms
_IPV6 = re.compile(r"(?<![\w:.])[0-9a-f:]{3,39}+(?![\w:])", re.IGNORECASE)

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is right by the Luhn checksum."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _address_part(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    value = digits.lstrip("0")
    return len(value) <= 3 and int(value or "0") <= 255


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of standard forms, by kind and start; overlaps only between kinds.

    Each kind's matches are the leftmost ones that do not overlap, less those whose numbers
    are not valid: address parts over 255, card numbers that are not 16 to 19 digits with a
    right check digit, and phone numbers of fewer than 8 or more than 15 digits.
    """
    spans: list[Span] = []
    if not _TRIGGER.search(text):
        return spans
    last = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while domain and start > last and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        if domain and start < at:
            spans.append(("email", start, last := domain.end()))
        at = text.find("@", domain.end() if domain and start < at else at + 1)
    for m in _IP.finditer(text):
        if all(map(_address_part, m[0].split("."))):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def _is_ipv6(value: str) -> bool:
    """Whether an address is valid; all that are in use outside one host's memory hold a digit."""
    try:
        return bool(_DIGITS.search(value) and ipaddress.IPv6Address(value))
    except ValueError:
        return False


def other_forms(text: str) -> dict[tuple[int, int], str]:
    """(start, end) and kind of addresses with their signs spelled out and of IPv6 addresses."""
    found = {}
    if _SPELLED.search(text):
        found |= {m.span(): "email" for m in _SPELLED_EMAIL.finditer(text)}
        found |= {m.span(): "ip" for m in _SPELLED_IP.finditer(text) if all(map(_address_part, _DIGITS.findall(m[0])))}
    if text.count(":") > 1:
        found |= {m.span(): "ipv6" for m in _IPV6.finditer(text) if m[0].count(":") > 1 and _is_ipv6(m[0])}
    return found


def islands(text: str) -> list[tuple[int, int]]:
    """(start, end) of runs of words that may be private, one space apart; other text never is.

    These words have a digit or @ or belong to a spelled-out address.
    """
    found: list[list[int]] = []
    trigger = _TRIGGER.search(text)
    while trigger:
        start = end = trigger.start()
        floor = found[-1][1] if found else 0
        while start > floor and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        if found and start - found[-1][1] <= 1:
            found[-1][1] = end
        else:
            found.append([start, end])
        trigger = _TRIGGER.search(text, end)
    if _SPELLED.search(text):
        last = 0
        for start, end in sorted(m.span() for form in (_SPELLED_EMAIL, _SPELLED_IP) for m in form.finditer(text)):
            if end <= last:
                continue
            while start > last and not text[start - 1].isspace():
                start -= 1
            while end < len(text) and not text[end].isspace():
                end += 1
            found.append([start, end])
            last = end
        runs, found = sorted(found), []
        for start, end in runs:
            if found and start - found[-1][1] <= 1:
                found[-1][1] = max(end, found[-1][1])
            else:
                found.append([start, end])
    return [(a, b) for a, b in found]


FEATURES = ["any", "address sign and domain", "letters", "four dotted numbers", "parts up to 255", "under 8 digits",
            "8 to 15 digits", "16 to 19 digits", "right check digit", "plus", "brackets", "one number",
            "three or more numbers", "odd ends", "dots", "10 or 11 digits", "date",
            "spelled-out email", "spelled-out IP address", "IPv6 address"]


def span_features(span: str) -> list[bool]:
    """The whole-span features of ``FEATURES``, in their order, but for those of ``other_forms``."""
    numbers = _DIGITS.findall(span)
    digits = "".join(numbers)
    separators = set(span) - set("0123456789")
    dotted = len(numbers) == 4 and span == ".".join(numbers)
    return [True, bool(_DOMAIN.search(span)) and span.count("@") == 1 and " " not in span,
            any(c.isalpha() for c in separators), dotted, dotted and all(len(n) <= 3 and int(n) <= 255 for n in numbers),
            len(digits) < 8, 8 <= len(digits) <= 15, 16 <= len(digits) <= 19, 12 < len(digits) < 20 and luhn(digits),
            span[0] == "+", "(" in span and ")" in span, len(numbers) == 1, len(numbers) >= 3,
            not (span[0].isalnum() or span[0] in "+(") or not span[-1].isalnum(), "." in separators,
            len(digits) in (10, 11), bool(_DATE.fullmatch(span))]


def _log_sum(a: float, b: float) -> float:
    """log(exp(a) + exp(b))."""
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def token_bounds(text: str) -> list[int]:
    """Where tokens start, and the text's end."""
    return [0, *(m.end() for m in _TOKEN.finditer(text))]


def possible_spans(text: str, bounds: list[int], others: dict[tuple[int, int], str]) -> Iterator[tuple[int, int]]:
    """All spans of up to ``LONGEST`` tokens that could be private, by end, as boundary numbers.

    They hold a digit or @, consist of ``_CHARACTERS``, and do not cut a word. Those in
    ``others`` need none of this and may be longer.
    """
    starts = {b: a for a, b in others}
    edge = [i for i, b in enumerate(bounds)
            if not (0 < b < len(text) and text[b - 1].isascii() and text[b - 1].isalnum()
                    and text[b].isascii() and text[b].isalnum())]
    first = 0
    for k, j in enumerate(edge):
        while j - edge[first] > LONGEST:
            first += 1
        other = bisect.bisect_left(bounds, starts[bounds[j]]) if bounds[j] in starts else None
        if other is not None:
            yield other, j
        for i in edge[first:k]:
            if (i != other and not text[bounds[i]].isspace() and not text[bounds[j] - 1].isspace()
                    and _TRIGGER.search(text, bounds[i], bounds[j]) and _CHARACTERS.fullmatch(text, bounds[i], bounds[j])):
                yield i, j


def features_of(text: str, bounds: list[int], spans: list[tuple[int, int]], others: dict[tuple[int, int], str]) -> np.ndarray:
    """One row of ``FEATURES`` per span."""
    rows = []
    for i, j in spans:
        form = others.get((bounds[i], bounds[j]))
        rows.append([*span_features(text[bounds[i]:bounds[j]]), form == "email", form == "ip", form == "ipv6"])
    return np.array(rows, float).reshape(-1, len(FEATURES))


def best_segmentation(text: str, weights: np.ndarray) -> list[Span]:
    """The segmentation of an island with the highest score; tokens outside spans score 0.

    Spans are scored ``_SCORED`` at a time, so a long table of numbers needs little memory.
    """
    bounds, others = token_bounds(text), other_forms(text)
    spans = possible_spans(text, bounds, others)
    total, chosen = [0.0], [None]  # best score up to each boundary, and the span ending there
    while block := list(itertools.islice(spans, _SCORED)):
        scores = features_of(text, bounds, block, others) @ weights
        for (i, j), kind, score in zip(block, scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()):
            while len(total) <= j:
                total.append(total[-1])
                chosen.append(None)
            if total[i] + score > total[j]:
                total[j], chosen[j] = total[i] + score, (i, kind)
    found, j = [], len(total) - 1
    while j > 0:
        if chosen[j] is None:
            j -= 1
        else:
            i, kind = chosen[j]
            found.append((KINDS[kind], bounds[i], bounds[j]))
            j = i
    return found[::-1]


@dataclass
class Lattice:
    """An island's token boundaries and the spans that may be private, as boundary numbers."""

    bounds: list[int]
    spans: list[tuple[int, int]]  # ordered by end
    features: np.ndarray

    @classmethod
    def of(cls, text: str) -> Lattice:
        """The whole lattice of an island, to learn from."""
        bounds, others = token_bounds(text), other_forms(text)
        spans = list(possible_spans(text, bounds, others))
        return cls(bounds, spans, features_of(text, bounds, spans, others))

    def shares(self, scores: np.ndarray) -> np.ndarray:
        """Each span's probability, given the log of its weight summed over kinds (forward-backward)."""
        n, values = len(self.bounds), scores.tolist()
        ahead, behind, at = [0.0] * n, [0.0] * n, 0
        for j in range(1, n):
            total = ahead[j - 1]
            while at < len(self.spans) and self.spans[at][1] == j:
                total = _log_sum(total, ahead[self.spans[at][0]] + values[at])
                at += 1
            ahead[j] = total
        behind = [None] * (n - 1) + [0.0]
        starts: dict[int, list[int]] = {}
        for s, (i, _) in enumerate(self.spans):
            starts.setdefault(i, []).append(s)
        for i in range(n - 2, -1, -1):
            total = behind[i + 1]
            for s in starts.get(i, ()):
                total = _log_sum(total, behind[self.spans[s][1]] + values[s])
            behind[i] = total
        return np.exp([ahead[i] + v + behind[j] - ahead[-1] for (i, j), v in zip(self.spans, values)])


def rewritten(kind: str, value: str) -> list[str]:
    """The same personal data in other common forms, to learn from beside the standard one."""
    if kind == "phone":
        local = value.split(" ", 1)[-1]
        return [value[1:], local, local.replace("(", "").replace(") ", "-"), local.replace("(", "").replace(") ", ".").replace("-", ".")]
    if kind == "card":
        digits = "".join(_DIGITS.findall(value))
        return [".".join(re.findall(".{1,4}", digits)), "/".join(re.findall(".{1,4}", digits))]
    if kind == "email":
        name, host = value.split("@")
        return [f"{name} [at] {host.replace('.', ' [dot] ')}", f"{name}(at){host}", f"{name} at {host.replace('.', ' dot ')}",
                f"{name}@{host.replace('.', '[.]')}"]
    a, b, c, d = map(int, value.split("."))
    return [value.replace(".", "[.]"), value.replace(".", " dot "), f"2002:{a:02x}{b:02x}:{c:02x}{d:02x}::1",
            f"2001:db8:0:0:{a:x}:{b:x}:{c:x}:{d:x}"]


def fit_weights(examples: list[tuple[str, list[Span]]], steps: int = 100, rate: float = 0.3, decay: float = 0.01) -> np.ndarray:
    """Weights (feature, kind) that make the examples' segmentations likely, by gradient ascent.

    An example is an island's text and its spans. Those whose spans cut words are left out.
    """
    lattices, gold = [], []
    for text, spans in examples:
        lattice = Lattice.of(text)
        places = {(lattice.bounds[i], lattice.bounds[j]): s for s, (i, j) in enumerate(lattice.spans)}
        if all((a, b) in places for _, a, b in spans):
            label = np.zeros((len(lattice.spans), len(KINDS)))
            for kind, a, b in spans:
                label[places[a, b], KINDS.index(kind)] = 1
            lattices.append(lattice)
            gold.append(label)
    weights = np.zeros((len(FEATURES), len(KINDS)))
    weights[0] = -4.0
    if not lattices:
        return weights
    features, gold = np.vstack([x.features for x in lattices]), np.vstack(gold)
    cuts = np.cumsum([len(x.spans) for x in lattices])[:-1]
    speed = np.full_like(weights, 1e-6)
    for _ in range(steps):
        scores = features @ weights
        summed = np.logaddexp.reduce(scores, axis=1)
        shares = np.concatenate([x.shares(s) for x, s in zip(lattices, np.split(summed, cuts))])
        slope = features.T @ (gold - np.exp(scores - summed[:, None]) * shares[:, None]) - decay * weights
        speed += slope**2
        weights += rate * slope / np.sqrt(speed) * 2
    return weights


def learned_weights(docs: DataFrame, documents: int = 20_000, examples: int = 1_500) -> np.ndarray:
    """Fit on up to ``examples`` islands from about ``documents`` sampled documents (doc_id, text)."""

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                spans = pattern_spans(text)
                for a, b in islands(text):
                    if b - a <= 200:
                        own = sorted((s - a, e - a, k) for k, s, e in spans if a <= s and e <= b)
                        if all(x[1] <= y[0] for x, y in zip(own, own[1:])):
                            rows.append((text[a:b], [f"{k}:{s}:{e}" for s, e, k in own]))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.list_(pa.string()))], ["island", "spans"])

    rows = (bounded_sample(docs.where("text IS NOT NULL"), documents).select("text")
            .mapInArrow(found, "island string, spans array<string>").distinct()
            .orderBy(F.xxhash64("island"), "island").limit(examples).collect())
    known = []
    for r in rows:
        spans = [(k, int(a), int(b)) for k, a, b in (s.split(":") for s in r["spans"])]
        known.append((r["island"], spans))
        if len(spans) == 1:
            kind, a, b = spans[0]
            for form in rewritten(kind, r["island"][a:b]):
                known.append((r["island"][:a] + form + r["island"][b:], [(kind, a, a + len(form))]))
    return fit_weights(known)


def added_spans(text: str, fixed: list[Span], weights: np.ndarray) -> list[Span]:
    """What the random field finds beside the ``fixed`` spans, which it never overlaps."""
    taken = sorted((a, b) for _, a, b in fixed)
    found = []
    for start, end in islands(text):
        for a, b in [*((a, b) for a, b in taken if a < end and b > start), (end, end)]:
            if start < a and (_TRIGGER.search(text, start, a) or _SPELLED.search(text, start, a)):
                found += [(k, start + i, start + j) for k, i, j in best_segmentation(text[start:a], weights)]
            start = max(start, b)
    return found


def private_spans(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, spans) of every row of ``docs`` (doc_id, text).

    ``spans`` lists kind, start, end and whether a pattern found it, ordered by kind as in
    ``KINDS`` and start. Positions count code points from 0 and ends are exclusive. Null and
    empty texts have no spans.
    """

    def ordered(text: str | None) -> list[dict]:
        fixed = pattern_spans(text or "")
        spans = [(*s, True) for s in fixed] + [(*s, False) for s in added_spans(text or "", fixed, weights)]
        return [{"kind": k, "start": a, "end": b, "standard": standard}
                for k, a, b, standard in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))]

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("standard", pa.bool_())]))

    def located(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([ordered(t) for t in batch.column(1).to_pylist()], kind)], ["doc_id", "spans"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(located, "doc_id long, spans array<struct<kind string, start long, end long, standard boolean>>"))
