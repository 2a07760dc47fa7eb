"""Skew-tolerant join for data where one join key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.session import stage

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
SALT_BUCKETS = 16

# Deliberately overestimates the memory that the rows use in a broadcast hash table.
_SIZE_IN_BYTES_EXPR = "coalesce(sum(octet_length(CAST(struct(*) AS STRING)) + 96), 0)"


class Lookup:
    """A lookup table with few rows per key, staged and sized for joins to heavily skewed facts.

    If the entries fit within :data:`BROADCAST_LIMIT_BYTES`, they are broadcast and the facts are
    not shuffled. Otherwise each key is salted into :data:`SALT_BUCKETS` buckets. Both join inputs
    then come directly from a shuffle, which adaptive query execution needs to split a hot key
    further. Set ``is_stored`` to skip staging for entries read directly from a table.
    """

    def __init__(self, entries: DataFrame, on: Sequence[str], is_stored: bool = False):
        self.entries = entries if is_stored else stage(entries)
        (self.size,) = self.entries.selectExpr(_SIZE_IN_BYTES_EXPR).first()
        self.is_broadcast = self.size <= BROADCAST_LIMIT_BYTES
        self._on = list(on)

    def join(
        self, facts: DataFrame, how: str = "inner", *, spread_by: str
    ) -> DataFrame:
        """Run an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join with ``facts`` on the left.

        ``spread_by`` is an expression over the facts that varies within a join key. It is hashed
        to get a deterministic salt, so a retried task sends its rows to the same partitions.
        """
        if self.is_broadcast:
            return facts.join(F.broadcast(self.entries), self._on, how)
        salted_df = facts.selectExpr(
            "*", f"pmod(xxhash64({spread_by}), {SALT_BUCKETS}) AS _salt"
        )
        replicated_df = self.entries.selectExpr(
            "*", f"explode(sequence(0L, {SALT_BUCKETS - 1}L)) AS _salt"
        )
        # Force a sort-merge join: Spark estimates the entries' size from their compressed files
        # and would otherwise broadcast all the replicated rows.
        return salted_df.join(
            replicated_df.hint("merge"), [*self._on, "_salt"], how
        ).drop("_salt")
