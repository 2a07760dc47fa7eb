"""Exact set membership over a known universe of keys, as a column expression without a join.

This implements the filter cascade of Larisch et al., "CRLite" (2017). The first Bloom filter holds
the members. The second holds the first filter's false positives within the universe, the third the
members that pass the second, and so on until a filter has no false positives. The first filter that
rejects a key determines its membership. Filters are built by aggregation and probed with Spark's
built-in functions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from templatelens.session import stage

# With k hashes the false positive rate is 1 / 2 ** k. Fewer hashes mean more levels and Spark jobs.
MIN_HASHES = 6


@dataclass(frozen=True)
class BloomFilter:
    """An immutable Bloom filter of strings, with possible false positives but no false negatives."""

    bits: bytes
    n_hashes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, n_hashes: int, seed: int
    ) -> "BloomFilter":
        """Build a filter from the ``key`` column, sized so that about half of its bits are set."""
        bits = bytearray(8 * math.ceil(n_keys * n_hashes / math.log(2) / 64))
        positions = (
            _bit_position(F.col("key"), F.lit(i), 8 * len(bits), seed)
            for i in range(n_hashes)
        )
        bitmap_words = (
            keys.select(F.explode(F.array(*positions)).alias("place"))
            .groupBy(F.expr("place DIV 64"))
            .agg(F.expr("bit_or(shiftleft(1L, CAST(place % 64 AS INT)))"))
        )
        for index, word in bitmap_words.collect():
            bits[8 * index : 8 * index + 8] = word.to_bytes(8, "little", signed=True)
        return cls(bytes(bits), n_hashes, seed)

    def passes(self, key: Column) -> Column:
        """Check whether all the bits for ``key`` are set, stopping at the first unset bit."""

        def is_bit_set(hash_index: Column) -> Column:
            position = _bit_position(key, hash_index, 8 * len(self.bits), self.seed)
            byte = F.substring(
                F.lit(self.bits), (F.shiftright(position, 3) + 1).cast("int"), F.lit(1)
            )
            return (
                F.getbit(
                    F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")
                )
                == 1
            )

        return F.forall(F.sequence(F.lit(0), F.lit(self.n_hashes - 1)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade that is exact only for keys in the universe it was built from."""

    levels: Sequence[BloomFilter]

    @classmethod
    def of(
        cls, members: DataFrame, universe: DataFrame, min_hashes: int = MIN_HASHES
    ) -> "BloomCascade":
        """Build a cascade. Both inputs need a non-null ``key`` column; duplicates are allowed.

        The universe is counted and filtered, but never shuffled. The first filter is sized to yield
        fewer false positives than it has members. The cascade therefore takes about
        ``1.44 * log2(universe / members) + 9`` bits per member, and under 70 for any real corpus.
        """
        included = stage(members.select("key").distinct())
        excluded = universe.select("key")
        n_included = included.count()
        n_excluded = excluded.count()
        levels = []
        while n_included:
            n_hashes = max(min_hashes, (n_excluded // n_included).bit_length())
            levels.append(
                BloomFilter.of(included, n_included, n_hashes, seed=len(levels))
            )
            positives = excluded.filter(levels[-1].passes(F.col("key"))).distinct()
            included, excluded = (
                stage(positives.join(included, "key", "left_anti")),
                included,
            )
            n_included, n_excluded = included.count(), n_included
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Check whether ``key``, which must belong to the universe, is a member."""
        level_hits = [level.passes(key) for level in self.levels]
        return reduce(lambda acc, hit: hit & ~acc, reversed(level_hits), F.lit(False))


def _bit_position(key: Column, hash_index: Column, n_bits: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), hash_index, key), F.lit(n_bits))
