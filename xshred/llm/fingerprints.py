"""Fingerprints of texts that add up: sums of wide vectors hashed from paragraphs.

The order of paragraphs doesn't matter, and paragraphs can be added to or taken
from a fingerprint without the rest of the text. Everything here is a Spark SQL
expression; no Python runs on the executors.

A paragraph's vector holds 252 numbers that are 0 or 1 by the bits of four 64-bit
hashes. Vectors are added number by number, modulo 2**20. Three numbers share a
long, with a free bit above each that takes the carry.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes of a paragraph; each gives WIDTH longs of three numbers.
SEEDS, WIDTH = (1, 2, 3, 4), 21

#: A paragraph ends at a line break or after a sentence.
BREAK = r"[\n\r]+|(?<=[.!?])\x20+"

_ONES = 1 | 1 << WIDTH | 1 << 2 * WIDTH
_CARRY = _ONES << (WIDTH - 1)
_NUMBERS = _CARRY - _ONES
_SIZE = 1 << (WIDTH - 1)


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def paragraphs(text: Column) -> Column:
    """Sentences and lines of a text, trimmed, without empty ones; none of a null text."""
    parts = F.transform(F.split(F.coalesce(text, F.lit("")), BREAK), lambda p: F.trim(p))
    return F.filter(parts, lambda p: p != "")


def _hashes(paragraphs: Column, seed: int) -> Column:
    return F.transform(paragraphs, lambda p: F.xxhash64(F.lit(seed), p))


def _sum_of_bits(hashes: Column, shift: int) -> Column:
    """Sums of three bits of all hashes, in one long."""
    add = lambda s, h: (s + F.shiftright(h, shift).bitwiseAND(_long(_ONES))).bitwiseAND(_long(_NUMBERS))
    return F.aggregate(hashes, _long(0), add)


def fingerprint(paragraphs: Column) -> Column:
    """Fingerprint of an array of paragraphs: their number modulo 2**20, then the sums of their vectors."""
    count = F.array(F.size(paragraphs).cast("long") % _SIZE)
    hashed = F.array(*(_hashes(paragraphs, seed) for seed in SEEDS))
    sums = F.transform(hashed, lambda h: F.array(*(_sum_of_bits(h, shift) for shift in range(WIDTH))))
    return F.concat(count, F.flatten(sums))


def added(one: Column, other: Column) -> Column:
    """Fingerprint of the paragraphs of both."""
    return F.zip_with(one, other, lambda x, y: (x + y).bitwiseAND(_long(_NUMBERS)))


def removed(one: Column, other: Column) -> Column:
    """Fingerprint of the first one's paragraphs without those of the other, which must be among them."""
    return F.zip_with(one, other, lambda x, y: (x.bitwiseOR(_long(_CARRY)) - y).bitwiseAND(_long(_NUMBERS)))


def _majorities(numbers: Column, count: Column) -> Column:
    """For each of the numbers in a long, one bit: was it added to by more than half of all paragraphs?

    Ties are broken by a hash.
    """
    twice = F.shiftleft(numbers, 1).bitwiseAND(_long(_NUMBERS)) + F.xxhash64(numbers).bitwiseAND(_long(_ONES))
    return (twice + (_SIZE - 1 - count) * _long(_ONES)).bitwiseAND(_long(_CARRY >> 1))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common paragraphs, 0 to 1.

    It is the cosine between both texts' counts of paragraphs: the angle follows from
    how often the same numbers hold a majority, so it is rarely off by more than 0.2.
    Equal fingerprints have 1, that of an empty text and any other have 0.
    """
    m, n = F.get(one, F.lit(0)), F.get(other, F.lit(0))
    differ = F.zip_with(one, other, lambda x, y: F.bit_count(_majorities(x, m).bitwiseXOR(_majorities(y, n))))
    angle = math.pi / (len(SEEDS) * WIDTH * 3) * F.aggregate(F.slice(differ, 2, len(SEEDS) * WIDTH), F.lit(0), lambda s, x: s + x)
    empty = (m == 0) | (n == 0)
    return F.when(one == other, 1.0).when(empty, 0.0).otherwise(F.greatest(F.lit(0.0), F.cos(angle)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint in hexadecimal digits, numbers divided by dots."""
    return F.array_join(F.transform(fingerprint, F.hex), ".")


def fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text to the columns of ``docs``.

    Null, empty and blank texts have no paragraphs; their fingerprint is all zeros.
    Texts with the same paragraphs in another order have equal fingerprints, and so do
    repeated rows. A column called ``name`` is replaced.
    """
    return docs.withColumn(name, fingerprint(paragraphs(F.col(text))))
