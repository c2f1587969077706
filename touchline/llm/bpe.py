"""BPE encoding and decoding by depth-first traversal of a trie of distinct words.

The vocabulary file is one of the ``tokenizers`` library whose model marks word
ends with a suffix and whose pre-tokenizer never joins text across white space.
Under such a model the ids of a text are the ids of its white-space separated
words in a row, so only distinct words are ever encoded:

* the distinct new words of a slice of documents are inserted into a trie;
* each trie node stands for a prefix, and its state is the last token of that
  prefix's encoding. In byte-pair encoding every prefix of an encoding is itself
  the encoding of its text, so the last token of a longer prefix is the one
  vocabulary entry that ends there and may follow the state where it starts;
* a depth-first walk therefore works out each shared prefix once. The vocabulary entries
  that end at a letter come from an automaton over the vocabulary, so no others are tried.

Work stays in the scan's own partitions; nothing is shuffled.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Encoded words kept by a worker; beyond it, those of the texts in hand stay, and others are encoded again when met.
CACHED_WORDS = 400_000
#: Steps of the vocabulary's automaton, and pairs of neighbouring tokens, kept by a worker.
CACHED_STEPS = 500_000
#: Characters of text split into words at a time, which bounds a worker's memory.
SLICE_CHARS = 5_000_000
#: Letters by which neighbours in the sorted trie are compared; longer shared prefixes are worked out again.
COMPARED = 24

_WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")  # white space beyond ASCII


def read_vocabulary(path: str) -> str:
    """The vocabulary file's content, to be handed to the operators (a few MB, whatever the data)."""
    return Path(path).read_text(encoding="utf-8")


def _byte_letters() -> dict[int, str]:
    """Byte-level models write each byte as a printable letter: itself, or from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return {b: chr(b if b in plain else next(rest)) for b in range(256)}


class WordEncoder:
    """Encodes words with one vocabulary; ``ids_of`` keeps what it has worked out."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.rank = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.token = {i: t for t, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token |= {i: t for t, i in self.special.items()}
        self.final = {t.removesuffix(self.suffix): i for t, i in self.ids.items() if t.endswith(self.suffix)}
        self.inner = {t: i for t, i in self.ids.items() if not t.endswith(self.suffix)}
        self.begun = {t[:n] for t in self.final | self.inner for n in range(len(t) + 1)}
        self.id_bytes = [array("I", [i]).tobytes() for i in range(max(self.token) + 1)]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        pattern = split["pattern"]["Regex"]
        self.parts = regex.compile(pattern)
        self.ascii_parts = re.compile(pattern.replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9").replace(r"\s", " \t-\r"))
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.letters = _byte_letters()
        self.ids_of: dict[str, bytes] = {}
        self.steps: dict[str, tuple[str, tuple, tuple]] = {}
        self.follows: dict[int, bool] = {}
        self.made = {a + b: (a, b) for a, b in reversed(self.rank)}
        self.edges: tuple[dict, dict] = ({}, {})

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The tokens that stand at one edge while this one is put together, each with the rank of the merge that ends it."""
        edge = self.edges[side].get(token)
        if edge is None:
            edge, piece = [(token, len(self.rank))], token
            while piece in self.made:
                piece, rank = self.made[piece][side], self.rank[self.made[piece]]
                edge.append((piece, rank))
            self.edges[side][token] = edge
        return edge

    def _may_follow(self, last: int, token: int) -> bool:
        """Whether byte-pair encoding leaves these neighbours apart.

        Merges happen in order of rank, leftmost first. The two stay apart if no merge
        across their border comes up while both of its sides still stand there.
        """
        right = self._edge(self.token[token], 0)
        for left, left_ends in self._edge(self.token[last], 1):
            for piece, piece_ends in right:
                rank = self.rank.get((left, piece))
                if rank is not None and rank < left_ends and rank <= piece_ends:
                    return False
        return True

    def _step(self, text: str) -> tuple[str, tuple, tuple]:
        """The automaton's state after ``text``, a state and one more letter, and what ends there.

        A state is the longest end of the text read that some token begins with. Tokens that
        end there come longest first, as id and length: those inside a word, and those closing it.
        """
        state = text
        while state not in self.begun:
            state = state[1:]
        if len(self.steps) >= CACHED_STEPS:
            self.steps.clear()
        ends = [state[i:] for i in range(len(state))]
        step = self.steps[text] = (state, *(tuple((t[e], len(e)) for e in ends if e in t) for t in (self.inner, self.final)))
        return step

    def encode_trie(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of each word (written in byte letters), as little-endian unsigned 32-bit integers.

        The trie is kept as its branches in depth-first order: the sorted words, each of which
        leaves the branch before it where the two stop agreeing. For the node at depth n on the
        current branch, ``last[n]`` is its prefix's last token, which starts at ``starts[n]``, and
        ``states[n]`` the automaton's state.
        """
        steps, follows, id_bytes = self.steps, self.follows, self.id_bytes
        if len(follows) >= CACHED_STEPS:
            follows.clear()
        ordered = sorted(words)
        letters = np.array(["", *ordered], f"U{COMPARED}").view(np.uint32).reshape(-1, COMPARED)
        same = np.zeros((len(ordered), COMPARED + 1), bool)
        same[:, :-1] = letters[1:] == letters[:-1]
        found, last, starts, states, before = {}, [0], [0], [""], 0
        for word, n in zip(ordered, same.argmin(axis=1).tolist()):
            size = len(word)
            n = min(n, size - 1, max(before - 1, 0))  # the last letter of a word is encoded as such
            before = size
            if size >= len(last):
                last += [0] * size
                starts += [0] * size
                states += [""] * size
            state = states[n]
            for letter in word[n:]:
                n += 1
                text = state + letter
                state, inner, final = steps.get(text) or self._step(text)
                whole = None
                for token, length in inner if n < size else final:
                    start = n - length
                    if not start:
                        whole = token
                        continue
                    pair = last[start] << 20 | token
                    fits = follows.get(pair)
                    if fits is None:
                        fits = follows[pair] = self._may_follow(last[start], token)
                    if fits:
                        break
                else:
                    if whole is None:
                        raise ValueError(f"the vocabulary has no symbol for {letter!r}")
                    token, start = whole, 0
                last[n], starts[n], states[n] = token, start, state
            if start:
                ids = [id_bytes[token]]
                while start:
                    ids.append(id_bytes[last[start]])
                    start = starts[start]
                found[word] = b"".join(reversed(ids))
            else:
                found[word] = id_bytes[token]
        return found

    def _in_letters(self, part: str) -> str:
        """A part of a word in byte letters."""
        if part.isascii() and part.isprintable():
            return part
        return "".join(map(self.letters.__getitem__, part.encode("utf-8", "replace")))

    def learn(self, words: list[str]) -> None:
        """Work out the ids of normalised words not met before, and of their parts."""
        known = self.ids_of
        split = {w: (self.ascii_parts if w.isascii() else self.parts).findall(w) for w in words if not (w.isalpha() and w.isascii())}
        parts = {w for w in words if w not in split}.union(*split.values())
        written = {p: self._in_letters(p) for p in parts if p not in known}
        found = self.encode_trie(set(written.values()))
        for part, letters in written.items():
            known[part] = found[letters]
        for word, own in split.items():
            known[word] = b"".join([known[p] for p in own])

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a null text has none."""
        held: list[str] = []
        ready: dict[int, bytes] = {}  # of texts with special tokens
        size = 0
        for text in texts:
            text = text or ""
            if any(s in text for s in self.special):
                pieces = self.at_special.split(text)
                ready[len(held)] = b"".join([self.id_bytes[self.special[p]] if p in self.special else next(self.encode([p])) for p in pieces])
                text = ""
            if not text.isascii():
                text = _WIDE_SPACE.sub(" ", unicodedata.normalize("NFC", text)).replace("Σ", "σ")  # no final sigma
            held.append(text.lower())
            size += len(text)
            if size >= SLICE_CHARS:
                yield from self._encode_held(held, ready)
                held, ready, size = [], {}, 0
        if held:
            yield from self._encode_held(held, ready)

    def _encode_held(self, held: list[str], ready: dict[int, bytes]) -> Iterator[bytes]:
        """Ids of normalised texts, put together from those of their distinct words."""
        words = pc.ascii_split_whitespace(pa.array([t.encode("utf-8", "replace") for t in held], pa.binary()).cast(pa.string()))
        coded = words.values.dictionary_encode()
        distinct, places = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        fresh = [w for w in distinct if w not in self.ids_of]
        if len(self.ids_of) + len(fresh) > CACHED_WORDS:
            self.ids_of = {w: self.ids_of[w] for w in distinct if w in self.ids_of}
        self.learn(fresh)
        ids = [self.ids_of[w] for w in distinct]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begins, counts = (np.cumsum(lengths) - lengths)[places], lengths[places]
        ends = np.concatenate([[0], np.cumsum(counts)])
        stream = np.frombuffer(b"".join(ids), np.uint32)[np.repeat(begins - ends[:-1], counts) + np.arange(ends[-1])]
        borders = ends[words.offsets.to_numpy()].tolist()
        for i, (a, b) in enumerate(zip(borders, borders[1:])):
            yield ready[i] if i in ready else stream[a:b].tobytes()

    def decode(self, ids: bytes) -> str:
        """The tokens of these ids, special ones included, with spaces between them."""
        return " ".join(map(self.token.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(vocabulary)


def encode(text: str | Column, vocabulary: str) -> Column:
    """Token ids of a text column, as an array of integers. Null and empty texts give an empty array."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array([memoryview(x).cast("I").tolist() for x in encoder(vocabulary).encode(texts.to_pylist())], pa.list_(pa.int32()))

    return ids(text)


def decode(ids: str | Column, vocabulary: str) -> Column:
    """The text that an array of token ids stands for; null ids give null."""

    @F.arrow_udf(T.StringType())
    def texts(arrays: pa.Array) -> pa.Array:
        words = encoder(vocabulary)
        return pa.array([None if x is None else words.decode(array("I", x).tobytes()) for x in arrays.to_pylist()], pa.string())

    return texts(ids)


def digest(text: str | Column, vocabulary: str) -> Column:
    """Checksums of an encoding and of what it decodes to, without keeping either.

    A struct of ``n_tokens``, ``ids_sha256`` (over the ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256`` (over the decoded text in UTF-8). A null
    text counts as empty.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def checksums(texts: pa.Array) -> pa.Array:
        words = encoder(vocabulary)
        rows = [
            (len(ids) // 4, sha256(ids).hexdigest(), sha256(words.decode(ids).encode()).hexdigest())
            for ids in words.encode(x.as_py() for x in texts)
        ]
        n, of_ids, of_text = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return checksums(text)
