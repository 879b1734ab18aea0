"""Build a term vocabulary from a corpus and encode sets of terms as indices."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_list,
    count,
    explode,
    explode_outer,
    sort_array,
    unwrap_udt,
)

from waxledger.operators.counting import number_rows
from waxledger.operators.skew import salted_join
from waxledger.sources import scratch
from waxledger.sources.tables import create_local_dataframe

# A vocabulary up to this size is collected and broadcast. A larger one stays distributed and is joined.
MOST_BROADCAST_TERMS = 20_000

VOCABULARY_SCHEMA = "term string, term_index int, n_rows bigint"


@dataclass(frozen=True)
class Vocabulary:
    """Terms indexed from 0 in code point order, so indices depend only on the set of terms.

    ``table`` follows ``VOCABULARY_SCHEMA``. ``terms`` is None if the vocabulary is too large to broadcast.
    """

    table: DataFrame
    size: int
    terms: list[str] | None

    @classmethod
    def empty(cls, spark: SparkSession) -> Vocabulary:
        """Return an empty vocabulary, for vectors with no term features."""
        return cls(create_local_dataframe(spark, [], VOCABULARY_SCHEMA), 0, [])

    @classmethod
    def learn(cls, df: DataFrame) -> Vocabulary:
        """Fit a vocabulary on the ``terms`` column, with no minimum frequency. Terms must be unique within a row."""
        counts = (
            df.select(explode("terms").alias("term"))
            .groupBy("term")
            .agg(count("*").alias("n_rows"))
        )
        return cls.of_counts(counts)

    @classmethod
    def of_counts(cls, counts: DataFrame) -> Vocabulary:
        """Index a table of distinct ``term`` values and their ``n_rows``, such as a saved vocabulary."""
        counts = counts.select("term", "n_rows")
        head_rows = sorted(counts.take(MOST_BROADCAST_TERMS + 1))
        if len(head_rows) <= MOST_BROADCAST_TERMS:
            indexed = [
                (term, index, n_rows) for index, (term, n_rows) in enumerate(head_rows)
            ]
            table = create_local_dataframe(
                counts.sparkSession, indexed, VOCABULARY_SCHEMA
            )
            return cls(table, len(head_rows), [term for term, _ in head_rows])
        indexed = number_rows(counts, "term", "number").selectExpr(
            "term", "int(number) AS term_index", "n_rows"
        )
        table = scratch.materialize(indexed, "vocabulary")
        return cls(table, table.count(), None)

    def look_up(self, df: DataFrame, by: str, how: str = "inner") -> DataFrame:
        """Join the vocabulary on ``by``, either ``term`` or ``term_index``, to add the other column."""
        lookup = self.table.select("term", "term_index")
        if self.terms is None:
            return salted_join(df, lookup, by, how)
        return df.join(broadcast(lookup), by, how)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ``terms`` with their ascending ``indices``, ignoring unknown terms. Rows must be distinct."""
        other_columns = [column for column in df.columns if column != "terms"]
        if self.size == 0:
            return df.select(
                *other_columns, array().cast("array<int>").alias("indices")
            )
        if self.terms is not None:
            model = CountVectorizerModel.from_vocabulary(
                self.terms, inputCol="terms", outputCol="bag", binary=True
            )
            return model.transform(df).select(
                *other_columns, unwrap_udt("bag")["indices"].alias("indices")
            )
        exploded = df.select(*other_columns, explode_outer("terms").alias("term"))
        indexed = self.look_up(exploded, "term", "left")
        return indexed.groupBy(other_columns).agg(
            sort_array(collect_list("term_index")).alias("indices")
        )
