"""Score documents for toxicity with a weighted finite-state grammar of insults and threats."""

from waxledger.llm.toxicity.scoring import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    without_toxic,
)
from waxledger.llm.toxicity.training import train_toxicity

__all__ = [
    "THRESHOLD",
    "ToxicityModel",
    "score_toxicity",
    "train_toxicity",
    "without_toxic",
]
