"""Parsers for the coded text fields: seed codes, matchup IDs and venues."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable seed, after trimming and upper-casing: region letter W/X/Y/Z,
# one or two digits, then an optional play-in tail A or B.
SEED_PATTERN = r"^([WXYZ])([0-9]{1,2})([AB]?)$"

# A well-formed matchup ID, after trimming: three digit groups joined by '_'.
MATCHUP_ID_PATTERN = r"^([0-9]+)_([0-9]+)_([0-9]+)$"


def seed_parts(code: Column) -> dict[str, Column]:
    """Region, number, play-in flag and normal form of a seed code.

    Every value is NULL for an unreadable code (no match, or a number outside
    1-16).  The normal form is letter, two-digit number, lower-case tail:
    ``' x7'`` gives ``X07`` and ``'w16B'`` gives ``W16b``.
    """
    norm = F.upper(F.trim(code))
    digits = F.regexp_extract(norm, SEED_PATTERN, 2)
    number = F.when(norm.rlike(SEED_PATTERN), digits.try_cast("int"))
    ok = number.between(1, 16)
    region = F.when(ok, F.regexp_extract(norm, SEED_PATTERN, 1))
    tail = F.regexp_extract(norm, SEED_PATTERN, 3)
    return {
        "Region": region,
        "SeedNum": F.when(ok, number),
        "PlayIn": F.when(ok, tail != F.lit("")),
        "Seed": F.when(ok, F.concat(region, F.lpad(number.cast("string"), 2, "0"), F.lower(tail))),
    }


def seed_number(code: Column) -> Column:
    return seed_parts(code)["SeedNum"]


def matchup_id_parts(raw_id: Column) -> dict[str, Column]:
    """Trimmed ID plus its season and two team numbers; NULLs when malformed."""
    text = F.trim(raw_id)
    ok = F.coalesce(text.rlike(MATCHUP_ID_PATTERN), F.lit(False))

    def part(i: int, type_: str) -> Column:
        return F.when(ok, F.regexp_extract(text, MATCHUP_ID_PATTERN, i).try_cast(type_))

    return {"ID": text, "ok": ok, "Season": part(1, "int"),
            "TeamID1": part(2, "bigint"), "TeamID2": part(3, "bigint")}


def clean_venue(loc: Column) -> Column:
    """Trimmed, upper-cased venue reduced to H, A or N by its first letter; else NULL."""
    first = F.substring(F.upper(F.trim(loc)), 1, 1)
    return F.when(first.isin("H", "A", "N"), first)


def opposite_venue(loc: Column) -> Column:
    """The loser's venue: home and away swap, neutral stays."""
    return F.when(loc == "H", F.lit("A")).when(loc == "A", F.lit("H")).when(loc == "N", F.lit("N"))
