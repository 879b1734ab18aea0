"""Feature selection for release vectors."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

NUMERIC_FEATURES = ("year", "rating")
LABEL_TYPES = ("genre", "style")
FEATURES = (*NUMERIC_FEATURES, *LABEL_TYPES)


@dataclass(frozen=True)
class FeatureSelection:
    """The selected numeric features and label types, each in canonical order.

    Labels are tokenized into words by default. With ``whole_labels``, each full label name is a
    single term, so sharing a word does not make two labels more similar.
    """

    numbers: tuple[str, ...]
    label_types: tuple[str, ...]
    whole_labels: bool = False

    @classmethod
    def of(
        cls, features: Iterable[str] = FEATURES, whole_labels: bool = False
    ) -> FeatureSelection:
        """Build a selection from feature names. Raise ``ValueError`` if none are given or any is unknown."""
        selected = set(features)
        if not selected or not selected <= set(FEATURES):
            raise ValueError(
                f"choose at least one feature of {', '.join(FEATURES)}; got {sorted(selected)}"
            )
        numeric_features = tuple(name for name in NUMERIC_FEATURES if name in selected)
        return cls(
            numeric_features,
            tuple(name for name in LABEL_TYPES if name in selected),
            whole_labels,
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The names of all selected features."""
        return (*self.numbers, *self.label_types)


def all_feature_selections() -> list[FeatureSelection]:
    """Return a selection for every non-empty subset of features."""
    return [
        FeatureSelection.of(subset)
        for size in range(len(FEATURES))
        for subset in combinations(FEATURES, size + 1)
    ]
