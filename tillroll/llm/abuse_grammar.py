"""Abuse detection grammar, implemented as the composition of five weighted finite-state transducers.

Each transducer consumes one symbol per token and emits one for the next transducer. Composition multiplies the arc
weights. A match completes when the last transducer emits ``ABUSE``, and its weight is the product of its arc weights.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import reduce

import numpy as np


class Symbol(IntEnum):
    WORD = 0
    SIGN = auto()
    PAUSE = auto()
    STOP = auto()
    LINE_END = auto()
    QUOTE = auto()
    INSULT = auto()
    INTENSIFIER = auto()
    SPEAKER = auto()
    INTENT = auto()
    # Expresses intent or incitement without a separate speaker token.
    RESOLVE = auto()
    HARM = auto()
    TARGET = auto()
    # A target that is the object of a following verb.
    OBJECT = auto()
    NEGATION = auto()
    OPINION = auto()
    REPORT = auto()
    # These two are only emitted by transducers.
    THREAT = auto()
    ABUSE = auto()


# English, German, French and Spanish tokens for each symbol. Insults come from a separate lexicon.
VOCABULARY = {
    Symbol.PAUSE: ", ( ) – — but aber sondern mais pero",
    Symbol.STOP: ". .. ... … ! !! !!! ? ?? ??? ;",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.INTENSIFIER: """absolute bloody complete completely damn fucking really such total totally utter utterly
        verdammter völlig vraiment espèce maldito completamente""",
    Symbol.SPEAKER: "i i'm we we're ich wir j'ai je nous yo",
    Symbol.INTENT: "going shall wanna want will werden wollen veux",
    Symbol.RESOLVE: "gonna i'll should we'll sollte werde allons vais vamos voy",
    Symbol.HARM: """beat burn choke destroy hurt kill murder punch shoot stab strangle torture
        erschießen erwürgen töten umbringen verprügeln
        étrangler frapper massacrer tuer
        apuñalar golpear matar torturar""",
    Symbol.TARGET: """you you're your yourself yourselves
        dein deine dir du
        t'es toi tu
        eres tú usted ustedes""",
    Symbol.OBJECT: "dich euch te vous",
    Symbol.NEGATION: """ain't aren't can't cannot didn't doesn't don't isn't never no nobody not shouldn't wasn't
        weren't won't wouldn't
        kein keine nicht nie niemals
        jamais pas
        jamás nunca""",
    Symbol.OPINION: "believe call calling mean say saying think thinks creo digo pienso",
    Symbol.REPORT: """called claimed quoted reported said says shouted told wrote
        behauptete nannte sagte schrieb
        déclaré dit écrit traité
        dice dijo escribió llamó""",
}

# Arc weights, and the scope of each pattern in words.
INTENSIFIED = 1.5
AIMED = 2.0
THREATENED = 4.0
HARMED = 0.5
NEGATED = 0.1
REPORTED = 0.2
SPEAKER_REACH = 3
INTENT_REACH = 4
TARGET_REACH = 4
VICTIM_REACH = 2
NEGATION_REACH = 3
OPINION_REACH = 5

_VIOLENCE_WEIGHTS = {Symbol.THREAT: THREATENED, Symbol.HARM: HARMED}

# Directly after a negation, these reset its scope to the given length: "not going to hurt you", "don't think you are".
_NEGATION_CARRIERS = {
    Symbol.OPINION: OPINION_REACH,
    **dict.fromkeys(
        (Symbol.INTENSIFIER, Symbol.INTENT, Symbol.RESOLVE, Symbol.OBJECT),
        NEGATION_REACH,
    ),
}

CLAUSE_ENDS = (Symbol.STOP, Symbol.LINE_END)
_NON_WORD_SYMBOLS = (Symbol.SIGN, Symbol.QUOTE, Symbol.PAUSE)

Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """A start state and a transition function from (state, input symbol) to (next state, output symbol, weight)."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, returning a transducer over state pairs that feeds this one's output into it."""

        def composed_arc(states: tuple, symbol: Symbol) -> Arc:
            state, intermediate, weight = self.arc(states[0], symbol)
            other_state, output, other_weight = other.arc(states[1], intermediate)
            return (state, other_state), output, weight * other_weight

        return Transducer((self.start, other.start), composed_arc)


def _remaining_scope(
    remaining: int, symbol: Symbol, cue: Symbol, scope_length: int
) -> int:
    """Return the number of words left in a cue's scope after consuming ``symbol``."""
    if symbol == cue:
        return scope_length
    if symbol in CLAUSE_ENDS:
        return 0
    return remaining if symbol in _NON_WORD_SYMBOLS else max(remaining - 1, 0)


def _step_insult(intensified: bool, symbol: Symbol) -> Arc:
    """Emit ``ABUSE`` for an insult, with a higher weight after an intensifier or another insult."""
    if symbol == Symbol.INSULT:
        return True, Symbol.ABUSE, INTENSIFIED if intensified else 1
    return symbol == Symbol.INTENSIFIER, symbol, 1


def _step_threat(state: tuple[int, int], symbol: Symbol) -> Arc:
    """Rewrite ``HARM`` as ``THREAT`` when the speaker expresses intent or incitement."""
    speaker_scope, intent_scope = state
    cue = Symbol.RESOLVE if symbol == Symbol.INTENT and speaker_scope else symbol
    next_scope = (
        0
        if symbol == Symbol.TARGET
        else _remaining_scope(speaker_scope, symbol, Symbol.SPEAKER, SPEAKER_REACH)
    )
    output = Symbol.THREAT if symbol == Symbol.HARM and intent_scope else symbol
    return (
        (next_scope, _remaining_scope(intent_scope, cue, Symbol.RESOLVE, INTENT_REACH)),
        output,
        1,
    )


def _step_target(state: tuple[int, bool, int, float], symbol: Symbol) -> Arc:
    """Upweight insults that follow a target, and emit ``ABUSE`` for a threat or harm only if it has a victim.

    The victim is a following target or a preceding object. Any other preceding target is treated as the subject.
    """
    target_scope, has_object, victim_scope, pending_weight = state
    if symbol in (Symbol.TARGET, Symbol.OBJECT):
        target_state = (TARGET_REACH, symbol == Symbol.OBJECT, 0, 0)
        return (
            (target_state, Symbol.ABUSE, pending_weight)
            if victim_scope
            else (target_state, symbol, 1)
        )
    next_target_scope = _remaining_scope(
        target_scope, symbol, Symbol.TARGET, TARGET_REACH
    )
    target_state = (next_target_scope, has_object and next_target_scope > 0)
    if symbol == Symbol.ABUSE and target_scope:
        return (*target_state, 0, 0), Symbol.ABUSE, AIMED
    if symbol in _VIOLENCE_WEIGHTS and has_object:
        return (*target_state, 0, 0), Symbol.ABUSE, _VIOLENCE_WEIGHTS[symbol]
    if symbol in _VIOLENCE_WEIGHTS:
        return (*target_state, VICTIM_REACH, _VIOLENCE_WEIGHTS[symbol]), symbol, 1
    victim_scope = _remaining_scope(victim_scope, symbol, Symbol.THREAT, VICTIM_REACH)
    return (
        (*target_state, victim_scope, pending_weight if victim_scope else 0),
        symbol,
        1,
    )


def _step_negation(denial: int, symbol: Symbol) -> Arc:
    """Downweight abuse within a negation's scope, which ``_NEGATION_CARRIERS`` extend and a pause ends."""
    if denial == NEGATION_REACH and symbol in _NEGATION_CARRIERS:
        return _NEGATION_CARRIERS[symbol], symbol, 1
    next_scope = (
        0
        if symbol == Symbol.PAUSE
        else _remaining_scope(denial, symbol, Symbol.NEGATION, NEGATION_REACH)
    )
    return next_scope, symbol, NEGATED if denial else 1


def _step_reported_speech(state: tuple[bool, bool, bool], symbol: Symbol) -> Arc:
    """Downweight abuse inside quotation marks (tracked per line) or in a clause reporting someone else's speech."""
    quoted, reported, after_speaker = state
    next_quoted = symbol != Symbol.LINE_END and quoted != (symbol == Symbol.QUOTE)
    next_reported = (symbol == Symbol.REPORT and not after_speaker) or (
        reported and symbol not in CLAUSE_ENDS
    )
    return (
        (next_quoted, next_reported, symbol == Symbol.SPEAKER),
        symbol,
        REPORTED if quoted or reported else 1,
    )


CASCADE = (
    Transducer(False, _step_insult),
    Transducer((0, 0), _step_threat),
    Transducer((0, False, 0, 0), _step_target),
    Transducer(0, _step_negation),
    Transducer((False, False, False), _step_reported_speech),
)


class Grammar:
    """A transducer cascade compiled into one transition table over its reachable states.

    ``LINE_END`` must reset every transducer to its start state.
    """

    def __init__(self, cascade: tuple[Transducer, ...] = CASCADE):
        composed = reduce(Transducer.then, cascade)
        states = [composed.start]
        state_ids = {composed.start: 0}
        self._next: list[list[int]] = []
        weights = []
        for state in states:
            arcs = [composed.arc(state, symbol) for symbol in Symbol]
            for next_state, _, _ in arcs:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            self._next.append([state_ids[next_state] for next_state, _, _ in arcs])
            weights.append(
                [weight if output == Symbol.ABUSE else 0 for _, output, weight in arcs]
            )
        self._weights = np.array(weights, float)

    def match_weights(self, symbols: np.ndarray) -> np.ndarray:
        """Return the weight of the match ending at each symbol, or 0 if there is none."""
        state, transitions = 0, self._next
        states = [
            0,
            *(state := transitions[state][symbol] for symbol in symbols.tolist()),
        ]
        return self._weights[states[:-1], symbols]
