"""Small invented texts for the tests of the corpus operators."""

from __future__ import annotations

import random

WORDS = "river stone lantern quiet market bridge copper window garden signal autumn harbour paper violet engine meadow winter thread candle forest".split()


def prose(seed: int, n_words: int) -> str:
    """Words that repeat at random; equal seeds give equal texts."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n_words))


# Made up for the tests: texts that are hard to cut, hash or count.
ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "one two three",
    "É́ naïve  ça va",
    "日本語のテキスト と 空白",
    "🙂🙂 🙂",
    "it's we'll they've 'tis 's 'll'd  x'",
    "line\n\nline\r\nline\n",
    "\x00 a \x1c b",
    "a" * 3000,
    "z9 " * 2000,
]
