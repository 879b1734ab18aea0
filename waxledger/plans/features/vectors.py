"""Build release feature vectors: a multi-hot encoding of vocabulary terms, followed by year and rating.

Vectors are sparse: ``indices`` holds the positions of the ones and ``numbers`` the trailing numeric features.
Storage size therefore depends on the labels of the release, not on the vocabulary size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from waxledger.operators.combine import run_concurrently
from waxledger.operators.skew import salted_join
from waxledger.operators.vocabulary import Vocabulary
from waxledger.plans.features.choice import LABEL_TYPES, FeatureSelection
from waxledger.plans.features.labels import read_labels, with_terms
from waxledger.plans.features.scaling import YearBounds, scale_numeric_features
from waxledger.sources import scratch
from waxledger.sources.schemas import RELEASES
from waxledger.sources.tables import create_local_dataframe, read_table


@dataclass(frozen=True)
class FeatureSpace:
    """The state fitted on a catalogue that is needed to vectorize any release, including unseen ones."""

    choice: FeatureSelection
    bounds: YearBounds
    vocabulary: Vocabulary

    @property
    def width(self) -> int:
        """The number of dimensions."""
        return self.vocabulary.size + len(self.choice.numbers)

    def _with_numbers(self, releases: DataFrame) -> DataFrame:
        numeric_values = array(
            *[f"{name}_scaled" for name in self.choice.numbers]
        ).cast("array<double>")
        return (
            scale_numeric_features(releases, self.bounds)
            .withColumn("numbers", numeric_values)
            .drop("year_scaled", "rating_scaled")
        )

    def vectors(self, releases: DataFrame) -> DataFrame:
        """Add ``indices`` and ``numbers`` to releases with ``year``, ``rating`` and ``terms`` columns."""
        return self._with_numbers(self.vocabulary.encode(releases))

    def feature_names(self) -> DataFrame:
        """Return ``feature_index`` and ``feature`` for every dimension."""
        prefix = "" if self.choice.whole_labels else "word:"
        terms = self.vocabulary.table.selectExpr(
            "term_index AS feature_index", f"concat('{prefix}', term) AS feature"
        )
        numeric_features = enumerate(self.choice.numbers, self.vocabulary.size)
        return terms.union(
            create_local_dataframe(terms.sparkSession, numeric_features, terms.schema)
        )

    def entries(self, vectors: DataFrame) -> DataFrame:
        """Explode vectors into ``id_release``, ``feature_index`` and ``value`` per active term and numeric feature."""
        term_entries = (
            "transform(indices, index -> (index AS feature_index, 1D AS value))"
        )
        index_expr = f"{self.vocabulary.size} + place"
        numeric_entries = f"transform(numbers, (number, place) -> ({index_expr} AS feature_index, number AS value))"
        return vectors.selectExpr(
            "id_release", f"inline(concat({term_entries}, {numeric_entries}))"
        )


def releases_with_terms(
    spark: SparkSession, data_dir: str, selection: FeatureSelection
) -> DataFrame:
    """Return ``id_release``, ``year``, ``rating`` and ``terms`` for stored releases with every selected label type."""
    releases = read_table(spark, data_dir, RELEASES).select(
        "id_release", "year", "rating"
    )
    labels = (
        read_labels(spark, data_dir, selection.label_types)
        if selection.label_types
        else None
    )
    return with_terms(releases, labels, selection)


def fit_feature_space(
    spark: SparkSession, data_dir: str, selection: FeatureSelection
) -> tuple[FeatureSpace, DataFrame]:
    """Fit a feature space on a stored catalogue and return it with the vectors of the eligible releases.

    The year bounds are computed over all releases, including those without the selected label types.
    """

    def fit_vocabulary() -> tuple[DataFrame, Vocabulary]:
        releases = releases_with_terms(spark, data_dir, selection)
        if not selection.label_types:
            return releases, Vocabulary.empty(spark)
        releases = scratch.materialize(releases, "release-terms")
        return releases, Vocabulary.learn(releases)

    def fit_year_bounds() -> YearBounds:
        uses_year = "year" in selection.numbers
        return (
            YearBounds.of(read_table(spark, data_dir, RELEASES))
            if uses_year
            else YearBounds(None, None)
        )

    (releases, vocabulary), bounds = run_concurrently(
        spark, fit_vocabulary, fit_year_bounds
    )
    space = FeatureSpace(selection, bounds, vocabulary)
    return space, space.vectors(releases)


def _label_indices(
    spark: SparkSession, data_dir: str, output_col: str, whole_labels: bool
) -> DataFrame:
    space, vectors = fit_feature_space(
        spark, data_dir, FeatureSelection.of(LABEL_TYPES, whole_labels)
    )
    return vectors.select(
        "id_release", lit(space.width).alias("size"), col("indices").alias(output_col)
    )


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each label word with its index and release count, over releases with both a genre and a style.

    A word that appears in both genres and styles has a single vocabulary entry.
    """
    vocabulary = Vocabulary.learn(
        releases_with_terms(spark, data_dir, FeatureSelection.of(LABEL_TYPES))
    )
    return vocabulary.table.toDF("word", "word_index", "n_releases")


def release_bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each release that has a genre and a style as the indices of its label words."""
    return _label_indices(spark, data_dir, "word_indices", whole_labels=False)


def release_whole_label_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each release that has a genre and a style as the indices of its exact, untokenized label names."""
    return _label_indices(spark, data_dir, "label_indices", whole_labels=True)


def release_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clustering vectors in long format, with a named row for each label word, the year and the rating."""
    space, vectors = fit_feature_space(spark, data_dir, FeatureSelection.of())
    named_entries = salted_join(
        space.entries(vectors), space.feature_names(), "feature_index"
    )
    return named_entries.select("id_release", "feature_index", "feature", "value")
