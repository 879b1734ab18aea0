"""Resample a corpus to target domain and source weights, using soft domain assignments.

Only built-in Spark operations are used.
"""

from waxledger.llm.mixing.classifier import DomainClassifier, train_domain_classifier
from waxledger.llm.mixing.rates import Mixture, fit_mixture

__all__ = ["DomainClassifier", "Mixture", "fit_mixture", "train_domain_classifier"]
