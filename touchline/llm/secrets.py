"""Credential search: known patterns, and formats inferred from labelled credentials.

The known patterns find assignments, access keys and long hexadecimal runs. What they find
are labelled examples for the second search. The other long strings are ordinary ones for the
most part, but may hold credentials that no pattern knows; those that look like one are set
aside, and the rest is learnt from again. Of each kind of example a
prefix tree of each kind of example is folded into a probabilistic automaton by merging
states whose continuations do not differ significantly. Every long string of every text is
then scored by how much better the automaton of credentials explains it than the other.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct labelled strings of each kind that automata are inferred from, and how many letters of each at most.
LABELLED_STRINGS, LEARNT_LETTERS = 400, 200
#: Shortest string that is scored.
SHORTEST = 20
#: Significance of the test that keeps two states apart.
ALPHA = 0.05
#: Weight of symbols that a state has not seen, over this many symbols.
UNSEEN, SYMBOLS = 0.5, 70
#: A string is a credential if it is likelier as one by so much a letter (natural logarithm).
LEAST_SCORE = 0.5
KINDS = ("assign", "access", "hex", "format")
MASK = "[secret]"

_assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_keywords = ("password", "passwd", "secret", "token", "apikey", "api_key")
_access = re.compile("AKIA[A-Z0-9]+")
_hex = re.compile("[0-9a-f]{24,}")
_string = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % SHORTEST)


@dataclass
class Automaton:
    """``moves[state]``: for each symbol the next state and its log-probability; ``unseen[state]``: that of any other."""

    moves: list[dict[str, tuple[int, float]]]
    unseen: list[float]

    def log_likelihood(self, text: str) -> float:
        """Of the symbols of a string. After an unknown symbol the automaton starts again."""
        state, total = 0, 0.0
        for symbol in text:
            move = self.moves[state].get(symbol)
            if move is None:
                total += self.unseen[state]
                state = 0
            else:
                state = move[0]
                total += move[1]
        return total


def infer(examples: Iterable[str]) -> Automaton:
    """Merge the prefix tree of the examples into an automaton, from the root outwards."""
    children: list[dict[str, int]] = [{}]
    seen: list[int] = [0]
    for example in sorted(examples):
        state = 0
        seen[0] += 1
        for symbol in example:
            if symbol not in children[state]:
                children[state][symbol] = len(children)
                children.append({})
                seen.append(0)
            state = children[state][symbol]
            seen[state] += 1
    count = [{c: seen[k] for c, k in own.items()} for own in children]

    def differ(n: int, a: int, m: int, b: int) -> bool:
        """Hoeffding's bound on two observed shares."""
        return bool(a and b) and abs(n / a - m / b) > math.sqrt(0.5 * math.log(2 / ALPHA)) * (a**-0.5 + b**-0.5)

    def alike(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            if any(differ(count[a].get(c, 0), seen[a], count[b].get(c, 0), seen[b]) for c in count[a].keys() | count[b].keys()):
                return False
            pairs += [(children[a][c], k) for c, k in children[b].items() if c in children[a] and seen[k] > 1]
        return True

    def fold(a: int, b: int) -> None:
        """Add all that follows b, still a tree, to a."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            seen[a] += seen[b]
            for c, k in children[b].items():
                count[a][c] = count[a].get(c, 0) + count[b][c]
                if c in children[a]:
                    pairs.append((children[a][c], k))
                else:
                    children[a][c] = k

    settled = [0]
    at = 0
    while at < len(settled):
        for symbol in sorted(children[settled[at]]):
            child = children[settled[at]][symbol]
            if child in settled:
                continue
            same = next((s for s in settled if alike(s, child)), None)
            if same is None:
                settled.append(child)
            else:
                children[settled[at]][symbol] = same
                fold(same, child)
        at += 1
        if at == len(settled) and any(k not in settled for s in settled for k in children[s].values()):
            at = 0  # folding added moves to states that were done
    number = {s: i for i, s in enumerate(settled)}
    moves, unseen = [], []
    for s in settled:
        total = sum(count[s].values()) + UNSEEN * SYMBOLS
        moves.append({c: (number[k], math.log((count[s][c] + UNSEEN) / total)) for c, k in children[s].items()})
        unseen.append(math.log(UNSEEN / total))
    return Automaton(moves, unseen)


@dataclass
class FormatModel:
    """Automata of credentials and of ordinary long strings; without either, nothing is scored."""

    secret: Automaton | None
    ordinary: Automaton | None

    def score(self, text: str) -> float:
        """How much likelier the string is as a credential, a letter."""
        if self.secret is None or self.ordinary is None:
            return -math.inf
        return (self.secret.log_likelihood(text) - self.ordinary.log_likelihood(text)) / len(text)


def learn(secrets: list[str], others: list[str]) -> FormatModel:
    """Automata of credentials and of the other strings without those that look like credentials.

    Strings likelier as a credential are set aside until none is left among the others.
    """
    secret = infer(secrets) if secrets else None
    while True:
        model = FormatModel(secret, infer(others) if others else None)
        plain = [x for x in others if model.score(x) <= 0]
        if len(plain) == len(others) or not plain:
            return model
        others = plain


def _long_words(text: str) -> Iterator[tuple[int, str]]:
    at = 0
    for word in text.split():
        if len(word) >= SHORTEST:
            at = text.index(word, at)
            yield at, word
            at += len(word)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the known patterns find; kinds are numbered as in KINDS."""
    spans = []
    lower = text.lower()
    if any(k in lower for k in _keywords):
        spans += [(m.start(), 0, m.end()) for m in _assign.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _access.finditer(text) if len(m[0]) >= 20]
    for at, word in _long_words(text):
        if len(word) >= 24:
            spans += [(at + m.start(), 2, at + m.end()) for m in _hex.finditer(word)]
    return sorted(spans)


def strings(text: str) -> Iterator[tuple[int, int]]:
    """Long runs of letters, digits and the signs of usual encodings."""
    for at, word in _long_words(text):
        for m in _string.finditer(word):
            yield at + m.start(), at + m.end()


def _overlaps(spans: list[tuple[int, int, int]], start: int, end: int) -> bool:
    return any(a < end and start < b for a, _, b in spans)


def fit(documents: DataFrame, text: str = "text", labelled_strings: int = LABELLED_STRINGS, learnt_letters: int = LEARNT_LETTERS) -> FormatModel:
    """Infer the formats from what the known patterns find in these documents.

    Of all distinct strings of each label, the ``labelled_strings`` smallest by hash are used, and
    of each its first ``learnt_letters``. Every string is scored whole.
    """

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for x in batch.column(0):
                whole = x.as_py() or ""
                spans = known_spans(whole)
                for a, kind, b in spans:
                    value = _assign.match(whole, a)[2] if kind == 0 else whole[a:b]
                    found |= {(value, True)} if len(value) >= SHORTEST else set()
                found |= {(whole[a:b], False) for a, b in strings(whole) if not _overlaps(spans, a, b)}
            values, secret = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.string()), pa.array(secret, pa.bool_())], ["value", "secret"])

    labelled = documents.select(text).mapInArrow(label, "value string, secret boolean").distinct().checkpoint()
    examples = []
    for secret in (True, False):
        chosen = labelled.where(F.col("secret") == secret).orderBy(F.xxhash64("value"), "value").limit(labelled_strings).collect()
        examples.append([r["value"][:learnt_letters] for r in chosen])
    return learn(*examples)


def find_spans(text: str, model: FormatModel) -> list[tuple[int, int, int]]:
    """Spans of known patterns and, apart from these, of strings in the format of a credential."""
    spans = known_spans(text)
    more = [(a, 3, b) for a, b in strings(text) if not _overlaps(spans, a, b) and model.score(text[a:b]) >= LEAST_SCORE]
    return sorted(spans + more)


def scan(text: str | Column, model: FormatModel) -> Column:
    """The credentials in a text column: an array of ``kind``, ``start`` and ``end`` (in characters, exclusive).

    Ordered by start, then kind as in KINDS. Null and empty texts give an empty array.
    """

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(texts: pa.Array) -> pa.Array:
        found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(x.as_py() or "", model)] for x in texts]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return spans(text)


def redact(text: str | Column, model: FormatModel) -> Column:
    """The text with every credential replaced by a mask; null stays null."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        out = []
        for x in texts:
            whole = x.as_py()
            parts, at = [], 0
            for a, _, b in find_spans(whole or "", model):
                if b > at:
                    parts += [whole[at:a], MASK] if a >= at else []
                    at = b
            out.append("".join(parts) + whole[at:] if parts else whole)
        return pa.array(out, pa.string())

    return masked(text)
