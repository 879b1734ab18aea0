"""Aggregate the genres and styles of each release into a single string or a set of terms.

Both label types are unioned and grouped once. Joining them would produce the cross product
of genres and styles for each release. ``collect_set`` deduplicates before the shuffle, so the
aggregation state for a release is never larger than its output row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    lower,
    map_from_arrays,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    when,
)

from waxledger.operators.combine import union_all
from waxledger.plans.features.choice import (
    LABEL_TYPES,
    FeatureSelection,
    all_feature_selections,
)
from waxledger.plans.features.scaling import (
    YearBounds,
    scaled_columns,
    scale_numeric_features,
)
from waxledger.sources.schemas import RELEASE_GENRES, RELEASE_STYLES, RELEASES
from waxledger.sources.tables import create_local_dataframe, read_table

LABEL_TABLES = {"genre": RELEASE_GENRES, "style": RELEASE_STYLES}

# A word is a sequence of two or more Unicode letters, digits or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def read_labels(
    spark: SparkSession, data_dir: str, label_types: Sequence[str] = LABEL_TYPES
) -> DataFrame:
    """Read labels as ``id_release``, ``label_type`` and ``name``, scanning only the tables for ``label_types``."""
    return union_all(
        read_table(spark, data_dir, LABEL_TABLES[label_type]).selectExpr(
            "id_release", f"'{label_type}' AS label_type", f"{label_type}_name AS name"
        )
        for label_type in label_types
    )


def words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words: ``Non-Song`` yields two and ``Q & Z`` yields none."""
    return array_distinct(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0))


def label_names(
    labels: DataFrame, label_types: Sequence[str] = LABEL_TYPES
) -> DataFrame:
    """Collect each release's distinct label names into one sorted array per label type, or null if it has none."""
    name_aggs = [
        expr(f"collect_set(name) FILTER (WHERE label_type = '{label_type}')").alias(
            label_type
        )
        for label_type in label_types
    ]
    aggregated = (
        labels.filter(col("label_type").isin(*label_types))
        .groupBy("id_release")
        .agg(*name_aggs)
    )
    return aggregated.withColumns(
        {name: when(size(name) > 0, sort_array(name)) for name in label_types}
    )


def with_terms(
    releases: DataFrame, labels: DataFrame | None, selection: FeatureSelection
) -> DataFrame:
    """Add the distinct ``terms`` of each release, keeping only releases that have every selected label type.

    Tokenization runs once per eligible release rather than once per release-label row.
    """
    label_types = selection.label_types
    if not label_types:
        return releases.withColumn("terms", array().cast("array<string>"))
    if selection.whole_labels:
        terms = concat(
            *[
                expr(f"transform({label_type}, name -> '{label_type}:' || name)")
                for label_type in label_types
            ]
        )
    else:
        terms = words(concat_ws(" ", *label_types))
    labelled = releases.join(label_names(labels, label_types).dropna(), "id_release")
    return labelled.select(*releases.columns, terms.alias("terms"))


def label_texts(labels: DataFrame) -> DataFrame:
    """Build ``genre``, ``style`` and ``genre_style`` strings per release, null where the labels are missing."""
    texts = label_names(labels).withColumns(
        {label_type: array_join(label_type, ",") for label_type in LABEL_TYPES}
    )
    return texts.withColumn("genre_style", concat("genre", lit(" "), "style"))


def release_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled year, scaled rating and label text for each release with both a genre and a style.

    The text is the genres, a space and the styles, with each list sorted and comma-separated.
    """
    releases = read_table(spark, data_dir, RELEASES)
    texts = (
        label_texts(read_labels(spark, data_dir))
        .selectExpr("id_release", "genre_style AS label_text")
        .dropna()
    )
    features = scale_numeric_features(releases, YearBounds.of(releases)).join(
        texts, "id_release"
    )
    return features.select("id_release", *scaled_columns(), "label_text")


def release_label_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per release and non-null label text: genres, styles and both combined."""
    release_texts = label_texts(read_labels(spark, data_dir)).join(
        read_table(spark, data_dir, RELEASES).select("id_release"), "id_release"
    )
    return release_texts.unpivot("id_release", None, "choice", "label_text").dropna()


def _coverage_by_labels(
    releases: DataFrame, labels: DataFrame, selections: Sequence[FeatureSelection]
) -> DataFrame:
    """Compute ``n_releases`` and ``n_words`` for each label type combination in ``selections``, in one pass.

    To avoid double counting, only a release's first name and a name's first word contribute to ``n_releases``.
    Only distinct names are tokenized.
    """
    # A missing label type is null, and concat propagates that null to every combination that includes it.
    names_by_combination = {
        ",".join(selection.label_types): concat(array(), *selection.label_types)
        for selection in selections
    }
    combination_map = map_from_arrays(
        lit(list(names_by_combination)), array(*names_by_combination.values())
    )
    is_first = coalesce("position", lit(0)) == 0
    name_counts = (
        releases.join(label_names(labels), "id_release", "left")
        .select(explode(combination_map).alias("labels", "names"))
        .dropna()
        .select("labels", posexplode_outer("names").alias("position", "name"))
        .groupBy("labels", "name")
        .agg(count_if(is_first).alias("n_releases"))
    )
    return (
        name_counts.select(
            "labels",
            "n_releases",
            posexplode_outer(words("name")).alias("position", "word"),
        )
        .groupBy("labels")
        .agg(
            F.sum(when(is_first, col("n_releases"))).alias("n_releases"),
            count_distinct("word").alias("n_words"),
        )
    )


def feature_choice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for every feature selection, how many releases would be clustered and in how many dimensions.

    Only the selected label types determine which releases are eligible; each numeric feature just adds a dimension.
    """
    selections = all_feature_selections()
    counts = _coverage_by_labels(
        read_table(spark, data_dir, RELEASES), read_labels(spark, data_dir), selections
    )
    selection_rows = [
        (
            ",".join(selection.features),
            ",".join(selection.label_types),
            len(selection.numbers),
        )
        for selection in selections
    ]
    coverage = create_local_dataframe(
        spark, selection_rows, "features string, labels string, n_numbers int"
    ).join(counts, "labels", "left")
    return coverage.fillna(0).selectExpr(
        "features", "n_releases", "int(n_numbers + n_words) AS n_dimensions"
    )
