"""Encoding against the tokenizers library, and packing against its own promises and a plain search."""

import os
import random
import struct
import zlib

import numpy as np
from tokenizers import Tokenizer

from touchline.llm import packing


def _library(folder):
    tokenizer = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_cuts_cost_no_more_than_any_others():
    draw = random.Random(3)
    for _ in range(200):
        places = np.cumsum([0] + [draw.randint(1, 12) for _ in range(12)])
        penalties = np.array([0.0] + [draw.choice([0, 4, 64]) for _ in range(12)])
        free = {32 // 2, 32 // 4, 32 // 8}

        def cost(cuts):
            begins = [0, *cuts[:-1]]
            sizes = [places[b] - places[a] for a, b in zip(begins, cuts)]
            return sum(0 if s in free else 32 - s for s in sizes) + sum(penalties[c] for c in cuts)

        best = [0.0] + [float("inf")] * 12
        for i in range(1, 13):
            for j in range(i):
                size = places[i] - places[j]
                if size <= 32:
                    best[i] = min(best[i], best[j] + (0 if size in free else 32 - size) + penalties[i])
        cuts = packing.choose_cuts(places, penalties, 32)
        assert cuts[-1] == 12 and cost(cuts) == best[12]
