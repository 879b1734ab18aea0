"""Encode sets of names, such as the genres of a release, as bitsets for joins and aggregations.

Joining a table to a link table repeats each row once per name, so a record with many names and
many rows fans out to their product. A bitset stores up to 64 names in one row, and sets are
unioned with ``bit_or``. The bits are decoded back to names only after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, count, explode, expr

from waxledger.operators.vocabulary import Vocabulary

NAMES_PER_WORD = 64

# Column names for a bitset's word index and bitmask. A set spanning multiple 64-bit words has one row per word.
WORD, BITS = "set_word", "set_bits"


def bitset_union() -> Column:
    """Return an aggregate expression that unions a group's bitsets. ``WORD`` must be a grouping column."""
    return bit_or(BITS).alias(BITS)


class NameSets:
    """Bitsets of the distinct names for each key in a link table. ``table`` has the key, ``WORD`` and ``BITS``."""

    def __init__(self, links: DataFrame, key: str, name: str):
        terms = links.select(key, col(name).alias("term"))
        self._names = Vocabulary.of_counts(
            terms.groupBy("term").agg(count("*").alias("n_rows"))
        )
        encoded_df = self._names.look_up(terms, "term").selectExpr(
            key,
            f"term_index div {NAMES_PER_WORD} AS {WORD}",
            f"shiftleft(1L, term_index % {NAMES_PER_WORD}) AS {BITS}",
        )
        self.table = encoded_df.groupBy(key, WORD).agg(bitset_union())

    def spell_out(self, df: DataFrame, name: str) -> DataFrame:
        """Explode each bitset into one row per name, with the decoded value in the column ``name``."""
        bit_positions = f"filter(sequence(0, {NAMES_PER_WORD - 1}), place -> bit_get({BITS}, place) = 1)"
        term_indices = expr(
            f"transform({bit_positions}, place -> int({WORD} * {NAMES_PER_WORD} + place))"
        )
        exploded_df = df.withColumn("term_index", explode(term_indices)).drop(
            WORD, BITS
        )
        return (
            self._names.look_up(exploded_df, "term_index")
            .drop("term_index")
            .withColumnRenamed("term", name)
        )
