"""A Bloom filter on join keys, used to avoid shuffling rows that cannot match.

Spark's runtime filters only drop rows, so they do not help a left join, which must keep
unmatched rows. This filter splits the rows instead. It is a *blocked* Bloom filter: a key's bits
share one 64-bit word, so it is a table of words, built by an aggregation and probed by one join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    expr,
    isnotnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from quayside.distributed.scratch import materialize
from quayside.functions.text import quoted

# The filter is broadcast, so cap its bit array at 8 MB regardless of the number of keys.
MAX_WORDS = 2**20

# These values give a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5

# Above this, the false positive rate reaches one third and no longer justifies a second scan.
MAX_KEYS = 20 * MAX_WORDS


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter on join keys, with no false negatives. Keys containing a null never match."""

    on: Sequence[str]
    n_words: int
    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, on: Sequence[str], n_keys: int) -> "KeyFilter":
        """Build a filter from the join keys of ``df``, sized for about ``n_keys`` keys."""
        n_words = min(n_keys // _KEYS_PER_WORD + 1, MAX_WORDS)
        words = df.groupBy(_word(on, n_words)).agg(bit_or(_bit_mask(on)).alias("_bits"))
        return cls(on, n_words, materialize(words))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and non-matches. Key types must match the filter's."""
        indexed = df.select("*", _word(self.on, self.n_words))
        probed = indexed.join(broadcast(self.words), "_word", "left")
        missing_bits = _bit_mask(self.on).bitwiseAND(
            bitwise_not(coalesce("_bits", lit(0)))
        )
        might_match = reduce(and_, map(isnotnull, self.on), missing_bits == 0)
        columns = list(map(quoted, df.columns))
        return probed.filter(might_match).select(columns), probed.filter(
            ~might_match
        ).select(columns)


def _word(on: Sequence[str], n_words: int) -> Column:
    """Compute the word index from the upper 32 bits of the key's hash."""
    return (shiftrightunsigned(xxhash64(*on), 32) % n_words).alias("_word")


def _bit_mask(on: Sequence[str]) -> Column:
    """Build the bit mask from the lower half of the key's hash, using six bits per position."""
    hash_expr = f"xxhash64({', '.join(map(quoted, on))})"
    bits = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    return expr(" | ".join(bits))
