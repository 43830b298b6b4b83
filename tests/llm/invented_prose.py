"""Invented prose for the corpus tests."""

WORDS = "river stone amber quiet lantern meadow copper violet harbour winter signal orchard".split()


def prose(n: int, seed: int = 0) -> str:
    """``n`` words that hardly repeat in the same order."""
    return " ".join(WORDS[(i * i * 7 + i * seed + seed) % 12] + str((i * 31 + seed * 17) % 97) for i in range(n))
