"""Attack grammar: (insult | threat) ∘ target ∘ negation ∘ reported speech.

The input is a clause encoded as word classes. Each accepting path tags one word as an attack, and
the path weight scales its severity based on the rest of the clause. Most states count the words
remaining in a cue's context window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from waxledger.llm.toxicity.transducers import (
    DONE,
    Arc,
    Transducer,
    compose,
    compile_transducer,
    union,
)

WORD_CLASSES = (
    ABUSIVE := "abusive",
    HARM := "harm",
    DOOM := "doom",
    INTENT := "intent",
    BOOSTER := "booster",
    FILLER := "filler",
    COPULA := "copula",
    YOU_ARE := "you_are",
    TARGET := "target",
    OWNER := "owner",
    SPEAKER := "speaker",
    THING := "thing",
    NEGATION := "negation",
    REPORT := "report",
    PAUSE := "pause",
    QUOTE := "quote",
    CONTRAST := "contrast",
    END := "end",
    OTHER := "other",
)

# These end the scope of every cue except reporting verbs. Every clause ends with ``END``.
BREAKS = (PAUSE, QUOTE, CONTRAST, END)

# Output labels. The target follows the verb in a threat ("kill you") and precedes it in a curse ("you should die").
ATTACKS = (INSULT := "insult", THREAT := "threat", CURSE := "curse")

BOOSTER_WEIGHT = 1.5
TARGETED_WEIGHT = 3.0
NEGATED_WEIGHT = 0.02
REPORTED_SPEECH_WEIGHT = 0.03

INTENT_WINDOW = 4
SUBJECT_WINDOW = 5
OBJECT_WINDOW = 3
NEGATION_WINDOW = 3
ATTRIBUTION_WINDOW = 4

# Maximum number of words between a subject pronoun and its copula, as in "you two boys are".
SUBJECT_WORDS = 2

# Attribution states: the author's own words, unquoted and quoted speech after "she said", and a standalone quote.
OWN = "own"
REPORTING = "reporting"
CITING = "citing"
QUOTING = "quoting"

# A standalone quote contains an attack and may still be attributed to a speaker later in the clause.
UNATTRIBUTED = "unattributed"


def _advance_cue_window(reach: int, symbol: str, cue: str, window_size: int) -> int:
    """Reset the window on a cue, close it on a break, and otherwise decrement it."""
    if symbol == cue:
        return window_size
    return 0 if symbol in BREAKS else max(reach - 1, 0)


def _insult_arcs(after_booster: bool, symbol: str) -> Iterator[Arc]:
    """Tag an abusive word as an insult, with a higher weight after a booster such as "utter"."""
    if symbol == ABUSIVE:
        yield INSULT, BOOSTER_WEIGHT if after_booster else 1.0, DONE
    yield symbol, 1.0, symbol == BOOSTER


def _threat_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Tag a violent word as a threat or curse if it follows an intent cue or is imperative (first after a break)."""
    if reach and symbol in (HARM, DOOM):
        yield THREAT if symbol == HARM else CURSE, 1.0, DONE
    yield symbol, 1.0, (
        1
        if symbol in BREAKS
        else _advance_cue_window(reach, symbol, INTENT, INTENT_WINDOW)
    )


def _advance_subject_window(reach: int, symbol: str) -> int:
    """Advance the window, keeping it full while the next word would describe the target, as after "you are such a"."""
    if symbol in (SPEAKER, THING):
        return 0
    if symbol in (FILLER, BOOSTER, ABUSIVE, NEGATION):
        return reach
    if symbol == OWNER:
        return SUBJECT_WINDOW - 1
    if symbol == YOU_ARE or (
        symbol == COPULA and reach >= SUBJECT_WINDOW - SUBJECT_WORDS
    ):
        return SUBJECT_WINDOW
    return _advance_cue_window(reach, symbol, TARGET, SUBJECT_WINDOW)


def _target_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Upweight targeted insults and require a target for threats and curses. Negative states expect an object."""
    if reach < 0:
        if symbol in (TARGET, OWNER):
            yield symbol, TARGETED_WEIGHT, DONE
        elif reach < -1 and symbol not in (THING, *BREAKS):
            yield symbol, 1.0, reach + 1
    elif symbol == THREAT:
        yield symbol, 1.0, -OBJECT_WINDOW
    elif symbol == INSULT:
        yield symbol, TARGETED_WEIGHT if reach == SUBJECT_WINDOW else 1.0, DONE
    elif symbol != CURSE:
        yield symbol, 1.0, _advance_subject_window(reach, symbol)
    elif reach:
        yield symbol, TARGETED_WEIGHT, DONE


def _negation_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Reduce an attack's weight to near zero if it closely follows a negation."""
    if symbol in ATTACKS:
        yield symbol, NEGATED_WEIGHT if reach else 1.0, DONE
    else:
        yield symbol, 1.0, (
            0
            if symbol == TARGET
            else _advance_cue_window(reach, symbol, NEGATION, NEGATION_WINDOW)
        )


def _next_attribution_state(state: str, symbol: str) -> str:
    """Return the next state. Reported speech ends at its closing quote or at "but"; "I said" does not start it."""
    if symbol == QUOTE:
        return {REPORTING: CITING, CITING: OWN, QUOTING: OWN}.get(state, QUOTING)
    if state in (CITING, QUOTING):
        return state
    if state == REPORTING:
        return OWN if symbol == CONTRAST else state
    if symbol == REPORT and state != SPEAKER:
        return REPORTING
    return SPEAKER if symbol == SPEAKER else OWN


def _reported_speech_arcs(state: str | int, symbol: str) -> Iterator[Arc]:
    """Downweight an attack if an attribution such as "she said" precedes it or closely follows its quote."""
    if state == UNATTRIBUTED:
        yield symbol, 1.0, {QUOTE: ATTRIBUTION_WINDOW, END: DONE}.get(symbol, state)
    elif isinstance(state, int):
        is_resolved = state == 1 or symbol in (REPORT, SPEAKER, END)
        yield symbol, REPORTED_SPEECH_WEIGHT if symbol == REPORT else 1.0, (
            DONE if is_resolved else state - 1
        )
    elif symbol not in ATTACKS:
        yield symbol, 1.0, _next_attribution_state(state, symbol)
    elif state == QUOTING:
        yield symbol, 1.0, UNATTRIBUTED
    else:
        yield symbol, (
            REPORTED_SPEECH_WEIGHT if state in (REPORTING, CITING) else 1.0
        ), DONE


def build_attack_grammar() -> Transducer:
    """Combine the five transducers and compile them into a single transition table."""
    attack = union(Transducer([False], _insult_arcs), Transducer([1], _threat_arcs))
    context = [
        Transducer([0], _target_arcs),
        Transducer([0], _negation_arcs),
        Transducer([OWN], _reported_speech_arcs),
    ]
    return compile_transducer(reduce(compose, context, attack), WORD_CLASSES)
