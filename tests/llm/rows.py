"""Small made-up documents with the odd cases every operator must take."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, SIZE string"


def words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"{'aeiou'[rng.randrange(5)]}w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents() -> list[tuple]:
    """Null, empty and blank texts, repeats, near copies, ties, a long text, clashing columns."""
    base = words(1, 300)
    near = [*base[:150], "changed", *base[151:]]
    found = [
        (0, " ".join(base)),
        (1, " ".join(near)),
        (2, " ".join(base)),
        (3, None),
        (4, ""),
        (5, " \t\n"),
        (6, "One two\tthree\nOne two\x0bthree é ½ # $ x"),
        (7, "a"),
        (8, " ".join(words(2, 20_000))),
        (9, " ".join(["same"] * 500)),
        (10, "\n".join([" ".join(words(3, 90))] * 2)),
        (11, "x y <|endoftext|> z's ▁ <s>"),
        (None, " ".join(words(4, 120))),
        (13, " ".join(words(5, 120))),
        (13, " ".join(words(5, 120))),
    ]
    found += [(100 + i, " ".join(words(10 + i, 60 + i))) for i in range(40)]
    sources = ["b", None, "a", "é", "B"]
    return [(i, text, "en", sources[n % 5], None, "clash", None) for n, (i, text) in enumerate(found)]
