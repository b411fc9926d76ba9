"""Deterministic random draws, noise text and pattern instances as Spark expressions.

Draws are hashes of ``(seed, row id, tag)``, not a random-number stream, so
the same settings give the same rows whatever the partitioning or the number
of executors.

Patterns are written in a small language of tokens, see :func:`pattern_parts`.
A pattern becomes data, a column of alphabets, so one plan serves any number of
patterns.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

DRAW_SCALE = 1_000_000
OPEN_REPEATS = 8  # most copies beyond the least that an open repeat draws


def _tag(t: Column | int | str) -> Column:
    return F.lit(t) if isinstance(t, (int, str)) else t


def draw(seed: Column, row: Column, *tags: Column | int | str) -> Column:
    """A non-negative 64-bit hash of ``(seed, row, *tags)``."""
    return F.abs(F.xxhash64(seed, row, *[_tag(t) for t in tags]) % F.lit(2**62))


def pick(seed: Column, row: Column, n: Column | int, *tags: Column | int | str) -> Column:
    """Uniform integer in ``[0, n)``."""
    n_col = F.lit(n) if isinstance(n, int) else n
    return (draw(seed, row, *tags) % n_col).cast("int")


def uniform(seed: Column, row: Column, *tags: Column | int | str) -> Column:
    """Uniform double in ``[0, 1)`` with a resolution of 1e-6."""
    return (draw(seed, row, *tags) % F.lit(DRAW_SCALE)) / F.lit(float(DRAW_SCALE))


# Characters of one hashed block: the first line of the base64 text of a 512-bit digest.
_BLOCK_CHARS = 76


def printable_text(seed: Column, row: Column, length: Column, tag: str) -> Column:
    """``length`` printable ASCII characters drawn from ``(seed, row, tag)``.

    They are the base64 text of SHA-512 digests, one for every 76 characters.
    """

    def block(number: Column) -> Column:
        key = F.concat_ws(":", seed.cast("string"), row.cast("string"), F.lit(tag), number.cast("string"))
        return F.substring(F.base64(F.unhex(F.sha2(key, 512))), 1, _BLOCK_CHARS)

    blocks = F.array_join(F.transform(F.sequence(F.lit(0), F.floor(length / _BLOCK_CHARS)), block), "")
    return F.substring(F.when(length <= _BLOCK_CHARS, block(F.lit(0))).otherwise(blocks), F.lit(1), F.greatest(length, F.lit(0)))


PARTS = "array<struct<options: array<array<string>>, least: int, most: int>>"

_REPEAT = r"(?:\{(?P<least>\d+)(?P<range>,(?P<most>\d*))?\}|(?P<sign>[*+?]))?"
_PART = re.compile(r"(?:\((?P<group>[^()]*)\)|(?P<single>\[[^\]]*\]|\\.|.))" + _REPEAT, re.S)
# One character: a class without negation, a literal, a digit or an escaped sign, perhaps a set number of times.
_CHARACTER = re.compile(r"(?:\[(?P<set>[^\\\[\]^&]+)\]|(?P<plain>[^\\\[\](){}|*+?.^$])|\\(?P<escaped>d|[^A-Za-z0-9]))(?:\{(?P<times>\d+)\})?", re.S)


def _alphabets(token: str, pattern: str) -> list[str]:
    """The characters to choose from at each place of a token."""
    found, at = [], 0
    while at < len(token):
        m = _CHARACTER.match(token, at)
        if not m:
            raise ValueError(f"pattern {pattern!r} is not made of tokens: {token[at:]!r}")
        if m["set"]:
            ranges = re.findall("(.)-(.)|(.)", m["set"], re.S)
            alphabet = "".join(single or "".join(map(chr, range(ord(low), ord(high) + 1))) for low, high, single in ranges)
        else:
            alphabet = m["plain"] or (string.digits if m["escaped"] == "d" else m["escaped"])
        found += [alphabet] * int(m["times"] or 1)
        at = m.end()
    return found


def pattern_parts(pattern: str) -> list[tuple[list[list[str]], int, int]]:
    """The parts of a token pattern: ``(options, least, most)`` each.

    A part is one token or a choice ``(a|b)`` between tokens, perhaps repeated.
    A token is a row of characters and classes such as ``[a-c0]``, ``\\d`` or
    ``\\.``.  An open repeat draws at most ``OPEN_REPEATS`` copies more than it
    needs.  Any other pattern raises ``ValueError``.
    """
    parts, at = [], 0
    while at < len(pattern):
        m = _PART.match(pattern, at)
        tokens = [m["single"]] if m["group"] is None else m["group"].split("|")
        least, most = {"*": (0, None), "+": (1, None), "?": (0, 1), None: (1, 1)}[m["sign"]]
        if m["least"]:
            least = int(m["least"])
            most = (int(m["most"]) if m["most"] else None) if m["range"] else least
        parts.append(([_alphabets(token, pattern) for token in tokens], least, least + OPEN_REPEATS if most is None else most))
        at = m.end()
    return parts


def pattern_instance(parts: Column, seed: Column, row: Column) -> Column:
    """A string that matches the pattern of ``parts``, as :func:`pattern_parts` gives them."""

    def token(part: Column, p: Column, copy: Column) -> Column:
        option = F.element_at(part["options"], pick(seed, row, F.size(part["options"]), p, copy) + 1)

        def character(alphabet: Column, place: Column) -> Column:
            return F.substring(alphabet, pick(seed, row, F.length(alphabet), p, copy, place) + 1, F.lit(1))

        return F.array_join(F.transform(option, character), "")

    def text(part: Column, p: Column) -> Column:
        copies = part["least"] + pick(seed, row, part["most"] - part["least"] + 1, p)
        every = F.sequence(F.lit(1), F.greatest(copies, F.lit(1)))
        return F.when(copies > 0, F.array_join(F.transform(every, lambda copy: token(part, p, copy)), "")).otherwise("")

    return F.array_join(F.transform(parts, text), "")
