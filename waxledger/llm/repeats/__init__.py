"""Remove long duplicate substrings from a corpus using run-length Burrows-Wheeler indexes."""

from waxledger.llm.repeats.removal import MIN_REPEAT_BYTES, remove_repeats

__all__ = ["MIN_REPEAT_BYTES", "remove_repeats"]
