"""Line-first cleaning: judge and remove lines, then reject documents that lost too much.

Each line is held against a few rules on its own. What fails is removed, so a good page
with a menu or a cookie notice keeps its prose; a document of which too little remains,
or which is too short or repeats itself, is rejected.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A document keeps its place if this share of the characters in its words survives.
LEAST_KEPT = 0.5
LEAST_WORDS = 10
#: Most percent of words in repeated five-word windows.
MOST_REPEATED = 20
#: Lines without closing punctuation and with fewer words are headings, buttons or menu entries.
SHORT_LINE = 5
#: Scripts without spaces: so many bytes, four characters or so, count as a word of a line's length.
BYTES_A_WORD = 12

SYMBOLS = b"[#*$%&|<>]"
#: Phrases of notices around a text. A line is a notice if more than this percent of its words are in such phrases.
MOST_BOILERPLATE = 40
BOILERPLATE = (
    b"accept cookies", b"all rights reserved", b"click here", b"cookie policy", b"enable javascript", b"log in to",
    b"privacy policy", b"read more", b"sign up for", b"skip to content", b"subscribe to our", b"terms of use", b"we use cookies",
)

_boilerplate = re.compile(rb"\b(?:" + b"|".join(BOILERPLATE) + rb")\b")
#: Signs as prose has them: 5%, $20, #1, Smith & Sons.
_in_prose = re.compile(rb"(?<=\d)%|[$#](?=\d)|(?<=\w )&(?= \w)")
_closing = re.compile("[.!?…:;。！？][\"'”’»)\\]]*$".encode())
_spaces = str.maketrans("", "", " \t\n\v\f\r")
_not_symbols = bytes(set(range(256)) - set(b"#*$%&|<>"))
_upper = bytes(set(range(256)) - set(range(65, 91)))
_letters = bytes(set(range(256)) - set(range(65, 91)) - set(range(97, 123)))

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, kept_share double, text string"
)


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """How many words lie in a window of ``width`` words that the text holds more than once."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = each[:n].copy()
    for k in range(1, width):
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(29)
        windows += each[k : k + n]
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    edge = np.zeros(len(words) + 1, np.int64)
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edge[:n] += twice
    edge[width:] -= twice
    return int((np.cumsum(edge) > 0).sum())


def line_fails(line: bytes, words: list[bytes]) -> bool:
    """Whether a line (stripped, with its words) is anything but prose."""
    n = len(words)
    signs = len(line.translate(None, _not_symbols))
    if 10 * signs > n + 10 and 10 * (signs - len(_in_prose.findall(line))) > n + 10:  # menus, markup and decoration
        return True
    if max(n, len(line) // BYTES_A_WORD) < SHORT_LINE and not _closing.search(line):
        return True
    if n >= SHORT_LINE and len(set(words)) * 3 < n and len(set(words)) < 50:  # the same few words again and again
        return True
    if n >= SHORT_LINE and 2 * len(line.translate(None, _upper)) > len(line.translate(None, _letters)) + 10:  # shouting
        return True
    return n < 40 and 100 * sum(len(x.split()) for x in _boilerplate.findall(line.lower())) > MOST_BOILERPLATE * n


def assess_text(text: str | None) -> tuple:
    """The values of ``assess`` for one text."""
    text = text or ""
    lines = text.encode("utf-8", "replace").split(b"\n")
    words, seen, kept = [], set(), []
    repeated = survived = total = 0
    for line in lines:
        own = line.split()
        if not own:
            kept.append(line)
            continue
        words += own
        size = sum(map(len, own))
        total += size
        again = line in seen
        repeated += again
        seen.add(line)
        if again and len(own) >= SHORT_LINE or line_fails(line.strip(), own):
            continue
        survived += size
        kept.append(line)
    n, again = len(words), repeated_words(words)
    failed = n < LEAST_WORDS or 100 * again > MOST_REPEATED * n
    share = survived / total if total else 0.0
    return (
        n, len(text.translate(_spaces)), len(re.findall(SYMBOLS, text.encode("utf-8", "replace"))), repeated, again,
        failed, not failed and share >= LEAST_KEPT, share, b"\n".join(kept).decode("utf-8", "replace"),
    )


def assess(text: str | Column) -> Column:
    """Counts, verdict and cleaned text of a text column, as one struct.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier
    one), ``n_repeat_words`` (words in repeated five-word windows), ``base_failed`` (too
    short or too repetitive), ``kept`` (the final verdict), ``kept_share`` (characters that
    survive line rules) and ``text`` (the surviving lines). Null and empty texts have no
    words and are rejected.
    """

    @F.arrow_udf(RESULT)
    def judged(texts: pa.Array) -> pa.Array:
        columns = list(zip(*(assess_text(x.as_py()) for x in texts))) or [()] * 9
        kinds = [*[pa.int64()] * 5, pa.bool_(), pa.bool_(), pa.float64(), pa.string()]
        names = [x.split()[0] for x in RESULT.split(", ")]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return judged.asNondeterministic()(text)  # else a filter on the result would work it out twice
