"""Small document tables for the tests; all texts are made up."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# White space of several kinds, special strings, no letters, nothing at all.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "a b", "A  b\t\n", "a b ", "é \xa0 x y　 ", "x<|endoftext|>y <|endoftext|>", "12 345 ... !!",
    "don't we'll I'M", "\x1c \x1d a\x1c", "naïve \U0001f600 ́x", "# # # $ $ a b c\na b c\na b c", "ΣΑΣ ﬁn",
]


def table(spark, texts, ids=None, lang=None, source=None):
    """A documents table with the given texts."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, lang and lang[k], source and source[k], None if t is None else len(t)) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(words: int, seed: int, kinds: int = 400) -> str:
    """Reproducible nonsense of so many words."""
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(kinds)}" for _ in range(words))
