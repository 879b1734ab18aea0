"""Pseudonymize PII with keyed, format-preserving surrogates."""

from waxledger.llm.pii.replacement import replace_personal_data

__all__ = ["replace_personal_data"]
