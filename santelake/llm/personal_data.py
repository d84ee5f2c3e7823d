"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the usual spellings.  A character tagger adds spellings that
the patterns miss, such as phone numbers without a country code or defanged
addresses.  All four kinds hold a digit or an ``@``, so the tagger reads the
surroundings of those characters, wherever they stand in the text.  Its
overlapping windows are reconciled by averaging their scores for each character
and finding the best tags of the whole stretch at once.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from santelake.llm.sequence_tagger import Tagger, best_tags, emissions, fit

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is tried from its first digit only; later starts could not match either.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Characters the tagger reads before and after a digit or ``@``, and per window.
AROUND, WINDOW = 24, 80

#: Characters, padding included, that are decoded at once.
GROUP_CHARS = 1 << 15

_CLASSES = "@.-+() _%/:=\"[]'\n#"


def _passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of each pattern's matches, by start and then kind.

    Matches of one kind don't overlap.  A match with an impossible number (an
    address part over 255, a wrong check digit, too few or too many digits) is
    dropped.  The time grows with the length of the text, whatever it holds.
    """
    spans, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            spans.append((start, last, 0))
        at = text.find("@", last)
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            spans.append((*match.span(), 1))
    for match in _CARD.finditer(text):
        if 14 <= len(digits := _digits(match[0])) <= 19 and _passes_luhn(digits):
            spans.append((*match.span(), 2))
    for match in _PHONE.finditer(text):
        if 10 <= len(_digits(match[0])) <= 15:
            spans.append((*match.span(), 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _class_table() -> np.ndarray:
    """Class of each ASCII character: digit, capital, other letter, or the mark itself."""
    table = np.full(129, 3, np.int8)
    for code in range(128):
        char = chr(code)
        table[code] = (0 if char.isdigit() else 1 if char.isupper() else 2 if char.isalpha()
                       else 4 + _CLASSES.index(char) if char in _CLASSES else 3)
    table[128] = 2  # anything beyond ASCII reads as a letter
    return table


_TABLE = _class_table()


def _classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _TABLE[np.minimum(codes, 128)]


def _made_up_examples(rng: np.random.Generator, count: int) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """Texts with labelled spans: personal data in many spellings, and numbers that are none."""
    def digits(n):
        return "".join(map(str, rng.integers(0, 10, n)))

    def word(low=1, high=10):
        return "".join(rng.choice(list("aeiourstnlmdhcé"), rng.integers(low, high)))

    def pick(*options):
        return options[rng.integers(len(options))]

    def email():
        host = f"{word(3, 8)}{pick('', digits(1))}{pick('.', '.', '[.]')}{word(3, 8)}{pick('.com', '.org', '.fr')}"
        return f"{word(3, 9)}{pick('', '.', '_')}{pick(digits(2), word(2, 6))}{pick('@', '@', ' @ ', '[@]')}{host}"

    def ip():
        return pick(".", ".", "[.]", " . ").join(str(n) for n in rng.integers(0, 256, 4))

    def card():
        return pick("", " ", "-", ".").join(digits(4) for _ in range(4))

    def phone():
        area, mid, end = digits(3), digits(3), digits(4)
        return pick(f"+{digits(1)} ({area}) {mid}-{end}", f"({area}) {mid}-{end}", f"{area}-{mid}-{end}",
                    f"+{digits(2)} {digits(3)} {digits(3)} {digits(3)}", f"0{digits(1)} " + " ".join(
                        digits(2) for _ in range(4)))

    def other():
        code = "".join(rng.choice(list("ABCDEFGHKLMNPQRSTUVWXYZ234567"), 16))
        token = "".join(rng.choice(list("0123456789abcdef"), rng.integers(18, 41)))
        return pick(f"{digits(1)}.{digits(1)}", f"version {digits(1)}.{digits(2)}.", f"AKIA{code}", token,
                    f'token = "{token}"', f"password={token[:18]}", f"20{digits(2)}-0{digits(1)}-1{digits(1)}",
                    f"{digits(2)}:{digits(2)}", digits(rng.integers(1, 8)), f"{digits(3)}.{digits(2)}", f"@{word(3, 9)}",
                    f"{digits(2)}/{digits(2)}/20{digits(2)}", f"{word()}{digits(3)}")

    makers = (email, ip, card, phone, other, other, other, other)
    for _ in range(count):
        text, spans = word(), []
        while len(text) < WINDOW:
            text += pick(" ", " ", " ", ", ", ". ", "\n")
            kind = rng.integers(len(makers)) if rng.random() < 0.25 else len(makers)
            piece = makers[kind]() if kind < len(makers) else pick(word(), word(), word().capitalize())
            if kind < len(KINDS):
                spans.append((len(text), len(text) + len(piece), int(kind)))
            text += piece
        yield text, spans


@functools.cache
def trained_tagger(examples: int = 2500, seed: int = 0) -> Tagger:
    """The tagger, trained once per process from labelled spans in ``examples`` made-up texts."""
    chars, tags = np.zeros((examples, WINDOW), np.int8), np.zeros((examples, WINDOW), np.int8)
    for row, (text, spans) in enumerate(_made_up_examples(np.random.default_rng(seed), examples)):
        chars[row] = _classes(text)[:WINDOW]
        for start, end, kind in spans:
            tags[row, start:end] = kind + 1
    return fit(chars, tags, 4 + len(_CLASSES), len(KINDS) + 1, seed=seed)


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """(start, end, kind) of what the tagger marks in each text."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    stretches = []
    for row, text in enumerate(texts):
        chars = _classes(text)
        marks = np.flatnonzero((chars == 0) | (chars == 4))
        if len(marks):
            # A stretch goes on to the next blank, so that it ends inside no address.
            blanks = np.append(np.flatnonzero((chars == _TABLE[32]) | (chars == _TABLE[10])), len(chars))
            ends = blanks[np.minimum(np.searchsorted(blanks, marks + AROUND), len(blanks) - 1)]
            cuts = np.flatnonzero(ends[:-1] <= marks[1:] - AROUND)
            for a, end in zip(marks[np.r_[0, cuts + 1]], ends[np.r_[cuts, len(marks) - 1]]):
                start = max(0, a - AROUND)
                stretches.append((row, start, chars[start:end + 1]))
    # Stretches of like length are decoded together, up to about GROUP_CHARS at a time.
    stretches.sort(key=lambda s: len(s[2]))
    last = 0
    while last < len(stretches):
        first = last
        while last < len(stretches) and (last == first or (last - first + 1) * len(stretches[last][2]) <= GROUP_CHARS):
            last += 1
        group = stretches[first:last]
        longest = max(len(group[-1][2]), WINDOW)
        # Short stretches end in line feeds, which no kind holds.
        padded = np.full((len(group), longest), _TABLE[10], np.int8)
        for i, (_, _, chars) in enumerate(group):
            padded[i, :len(chars)] = chars
        scores = np.zeros((longest, len(group), len(KINDS) + 1), np.float32)
        seen = np.zeros((longest, 1, 1), np.float32)
        for at in sorted({*range(0, longest - WINDOW, WINDOW // 2), longest - WINDOW}):
            scores[at:at + WINDOW] += emissions(tagger, padded[:, at:at + WINDOW].T)
            seen[at:at + WINDOW] += 1
        tags = best_tags(scores / seen, tagger.transitions)
        for i, (row, start, chars) in enumerate(group):
            own = np.r_[0, tags[:len(chars), i], 0]
            edges = np.flatnonzero(np.diff(own))
            found[row] += [(start + int(a), start + int(b), int(own[a + 1]) - 1)
                           for a, b in zip(edges, edges[1:]) if own[a + 1]]
    return found


def _is_possible(text: str, kind: int) -> bool:
    """Whether a tagged span has the digits of its kind; a card number also has a check digit."""
    count = len(_digits(text))
    return ("@" in text and "." in text, 4 <= count <= 12 and text.count(".") == 3,
            14 <= count <= 19 and _passes_luhn(_digits(text)), 9 <= count <= 15)[kind]


def personal_data_spans(text: Column, tagger: Tagger | None = None) -> Column:
    """Spans of personal data: an array of (start, end, kind, by_pattern), by start and kind.

    Positions count characters from 0, the end being the first one after.  All
    pattern matches are kept; a span of the tagger is added where it touches none.
    Null and empty texts have no spans.
    """
    tagger = tagger or trained_tagger()

    @F.arrow_udf("array<struct<start:int,end:int,kind:string,by_pattern:boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in texts]
        marked = [(i, text) for i, text in ((i, x.as_py()) for i, x in enumerate(texts))
                  if text and re.search("[0-9@]", text)]
        for (i, text), tagged in zip(marked, tagged_spans(tagger, [text for _, text in marked])):
            sure = pattern_spans(text)
            taken = np.array([(a, b) for a, b, _ in sure]).reshape(-1, 2)
            added = []
            for start, end, kind in tagged:
                piece = text[start:end]
                start, end = start + len(piece) - len(piece.lstrip()), end - len(piece) + len(piece.rstrip())
                if (_is_possible(text[start:end], kind)
                        and not ((taken[:, 0] < end) & (taken[:, 1] > start)).any()):
                    added.append((start, end, kind))
            out[i] = [{"start": a, "end": b, "kind": KINDS[k], "by_pattern": p} for a, b, k, p in sorted(
                [(*s, True) for s in sure] + [(*s, False) for s in added], key=lambda s: (s[0], s[2]))]
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                                 ("kind", pa.string()), ("by_pattern", pa.bool_())])))

    return spans(text)


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    step = F.aggregate(
        spans, F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda acc, s: F.when(s["start"] < acc["at"], F.struct(
            acc["done"].alias("done"), F.greatest(acc["at"], s["end"]).alias("at"))).otherwise(F.struct(
                F.concat(acc["done"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]),
                         F.lit("<"), s["kind"], F.lit(">")).alias("done"), s["end"].alias("at"))))
    return F.concat(step["done"], F.substring(text, step["at"] + 1, F.length(text)))
