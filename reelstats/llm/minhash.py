"""Compact document fingerprints by one-permutation MinHash, with DataFrame functions only.

Each word shingle is hashed once. The high bits of a hash name its bin, and a bin keeps its lowest
hash (Li, Owen and Zhang, NIPS 2012). An empty bin probes other bins, in an order of its own, until
one is filled (optimal densification; Shrivastava, ICML 2017). Only a few low-order bits per bin
are stored, so the share of equal bins is corrected for chance (Li and König, WWW 2010).
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_remove,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reelstats.llm.columns import bind_once, null_to_empty

_DIRECT_PROBES = 12


def shingle_hashes(text: Column | str, shingle_words: int = 5) -> Column:
    """A hash for each run of words, ignoring case. A shorter or empty text is one shingle."""

    def hashes(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        return transform(
            starts, lambda start: xxhash64(F.slice(words, start, shingle_words))
        )

    words = array_remove(split(lower(null_to_empty(text)), r"\s+"), "")
    return bind_once(transform(words, lambda word: xxhash64(word)), hashes)


@dataclass(frozen=True)
class MinHasher:
    """Makes and compares fingerprints of ``bins`` x ``bits`` bits, packed into 64-bit integers."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("bits must be 1, 2, 4, 8 or 16")
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError("bins must be a power of two that fills at least 64 bits")

    def fingerprint(self, text: Column | str) -> Column:
        """The fingerprint of a whole text. Null, empty and blank texts share one."""
        return bind_once(
            self._bin_minima(shingle_hashes(text, self.shingle_words)), self._packed
        )

    def likeness(self, one: Column | str, other: Column | str) -> Column:
        """The Jaccard similarity of two texts' shingles, estimated from their fingerprints."""
        lowest_bits = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def unequal_bins(a: Column, b: Column) -> Column:
            shifted = (
                shiftrightunsigned(a.bitwiseXOR(b), shift) for shift in range(self.bits)
            )
            return bit_count(
                reduce(lambda x, y: x.bitwiseOR(y), shifted).bitwiseAND(lowest_bits)
            )

        unequal = aggregate(zip_with(one, other, unequal_bins), lit(0), operator.add)
        by_chance = 2.0**-self.bits
        return greatest(
            (1 - unequal / self.bins - by_chance) / (1 - by_chance), lit(0.0)
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Each bin's lowest hash, or null. A sorted marker per bin keeps empty bins in place."""
        shift = 64 - (self.bins.bit_length() - 1)
        highest = (1 << shift) - 1
        markers = lit(list(range(-(1 << 63) + highest, 1 << 63, 1 << shift)))

        def first_of_each_bin(ordered: Column) -> Column:
            def opens_bin(value: Column, place: Column) -> Column:
                before = shiftright(get(ordered, place - 1), shift)
                return ~shiftright(value, shift).eqNullSafe(before)

            return F.filter(ordered, opens_bin)

        firsts = bind_once(sort_array(concat(hashes, markers)), first_of_each_bin)
        return transform(
            firsts, lambda low: when(low.bitwiseAND(highest) != highest, low)
        )

    def _densified(self, minima: Column, filled: Column) -> Column:
        """A hash per bin, mixed with the bin's number so that borrowed bits match independently.

        An expression cannot loop until a probe hits. After some misses, the filled bin with the
        lowest hashed priority is taken, which is distributed exactly as further probing is.
        """

        def value(own: Column, number: Column) -> Column:
            probes = (
                get(
                    minima,
                    xxhash64(number, lit(n)).bitwiseAND(self.bins - 1).cast("int"),
                )
                for n in range(_DIRECT_PROBES)
            )
            priorities = transform(
                filled,
                lambda other: xxhash64(number, -1 - other).bitwiseAND(-self.bins)
                + other,
            )
            donor = array_min(priorities).bitwiseAND(self.bins - 1).cast("int")
            return xxhash64(coalesce(own, *probes, get(minima, donor)), number)

        return transform(minima, value)

    def _packed(self, minima: Column) -> Column:
        per_integer = 64 // self.bits

        def append(packed: Column, value: Column) -> Column:
            return shiftleft(packed, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        def pack(values: Column) -> Column:
            starts = sequence(lit(1), lit(self.bins), lit(per_integer))
            zero = lit(0).cast("long")
            return transform(
                starts,
                lambda start: aggregate(
                    F.slice(values, start, per_integer), zero, append
                ),
            )

        numbers = sequence(lit(0), lit(self.bins - 1))
        filled = F.filter(numbers, lambda number: get(minima, number).isNotNull())
        return bind_once(
            bind_once(filled, lambda bins: self._densified(minima, bins)), pack
        )


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    hasher: MinHasher = MinHasher(),
) -> DataFrame:
    """Add the fingerprint of each row's whole ``text`` as ``name``, replacing such a column.

    Nothing is shuffled, and every row, repeated or not, gives one row. Null counts as empty.
    """
    return docs.withColumn(name, hasher.fingerprint(text))


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as lower-case hexadecimal digits."""
    digits = transform(fingerprint, lambda integer: lpad(F.hex(integer), 16, "0"))
    return lower(array_join(digits, ""))
