"""Small made-up documents with odd rows, and plain definitions of words."""

from __future__ import annotations

import random
import re

BLANK_WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    """Made-up text of ``n`` words with sentence ends and line breaks."""
    out = []
    for i in range(n):
        word = f"w{rng.randrange(vocabulary)}é" if rng.random() < 0.1 else f"w{rng.randrange(vocabulary)}"
        out.append(word + (rng.choice([".", ".\n", "!", ","]) if i % 9 == 8 else ""))
    return " ".join(out)


# Made up for the tests: blanks of several kinds, symbols, a lone very long word, repeated lines.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Two words here",
    "x" * 3_000_000,
    "same line\nsame line\n\nsame line \nother",
    "a b c a b c a b c",
    "menu | home | about | contact\n" * 3,
    "ÀÉ ß\x1cctrl\x0bvt\x0cff\rcr #*$%&|<>",
]
