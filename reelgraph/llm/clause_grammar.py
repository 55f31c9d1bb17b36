"""A weighted finite-state grammar for scoring toxic clauses.

Five small transducers each handle one concern: threats, repeated insults, negation scope, reported
speech, and whether a person is targeted. Each consumes the output symbols of the previous one.
They compose into a single deterministic automaton, in which the weight of a clause is the product
of the arc weights along its path.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

# Input symbols assigned by the lexicon, followed by derived symbols emitted by the transducers.
(
    WORD,
    INSULT,
    INTENSIFIER,
    HARM,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    PAUSE,
    STOP,
) = INPUTS = range(11)
THREAT, DENIED, REPORTED = range(11, 14)

# (untargeted, targeted) weights per finding. A clause takes the weight of its most severe finding.
CLAUSE_WEIGHTS = {
    WORD: (0, 0),
    DENIED: (0.1, 0.1),
    REPORTED: (0.2, 0.2),
    THREAT: (0, 4.0),
    INSULT: (1.0, 3.0),
}

_SCOPE_WORDS = 3
_INTENSIFIED, _PILED_UP = 1.25, 1.5
_MAX_CLAUSE_WEIGHT = 20.0

Arc = tuple[Hashable, int, float]
TransitionTable = list[list[tuple[int, float]]]


class Transducer(NamedTuple):
    """A weighted transducer. ``step(state, symbol)`` returns the next state, output symbol and arc weight."""

    start: Hashable
    step: Callable[[Hashable, int], Arc]


def _decay_scope(reach: int, symbol: int) -> int:
    """Return the remaining scope length: plain words decrement it and punctuation resets it to zero."""
    return 0 if symbol in (PAUSE, STOP) else max(0, reach - (symbol == WORD))


def _threat_transition(reach: int, symbol: int) -> Arc:
    """Tag a harm verb as a threat if it follows an intent word or starts a clause as an imperative."""
    if symbol == HARM:
        return reach, THREAT if reach else WORD, 1.0
    return (
        (
            _SCOPE_WORDS
            if symbol == INTENT
            else 1 if symbol == STOP else _decay_scope(reach, symbol)
        ),
        symbol,
        1.0,
    )


def _insult_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    """Upweight an insult that follows an intensifier or an earlier insult in the clause."""
    after_intensifier, seen_insult = state
    weight = (
        _INTENSIFIED**after_intensifier * _PILED_UP**seen_insult
        if symbol == INSULT
        else 1.0
    )
    return (
        (symbol == INTENSIFIER, symbol == INSULT or (seen_insult and symbol != STOP)),
        symbol,
        weight,
    )


def _negation_transition(reach: int, symbol: int) -> Arc:
    """Tag insults and threats within the scope of a negation as DENIED."""
    output = DENIED if reach and symbol in (INSULT, THREAT) else symbol
    return (
        _SCOPE_WORDS if symbol == NEGATION else _decay_scope(reach, symbol),
        output,
        1.0,
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    """Tag insults and threats after a reporting verb as REPORTED, until the clause or a quote opened in it ends."""
    in_report, in_quote = state
    output = (
        REPORTED if (in_report or in_quote) and symbol in (INSULT, THREAT) else symbol
    )
    if symbol == QUOTE:
        return (False, in_report and not in_quote), output, 1.0
    return (symbol == REPORT or (in_report and symbol != STOP), in_quote), output, 1.0


def _target_transition(state: tuple[frozenset, bool], symbol: int) -> Arc:
    """Collect a clause's findings and emit their maximum weight at STOP. A target can raise that weight."""
    findings, has_target = state
    if symbol == STOP:
        return (
            (frozenset(), False),
            STOP,
            max(
                (CLAUSE_WEIGHTS[finding][has_target] for finding in findings), default=0
            ),
        )
    return (
        (
            findings | ({symbol} & CLAUSE_WEIGHTS.keys() - {WORD}),
            has_target or symbol == TARGET,
        ),
        symbol,
        1.0,
    )


CASCADE = (
    Transducer(1, _threat_transition),
    Transducer(0, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
    Transducer((False, False), _insult_transition),
    Transducer((frozenset(), False), _target_transition),
)


def compose(cascade: Sequence[Transducer] = CASCADE) -> TransitionTable:
    """Build a table of (next state, weight) for every reachable state tuple and input. The start state is 0."""
    states = [tuple(transducer.start for transducer in cascade)]
    state_ids, transitions = {states[0]: 0}, []
    while len(transitions) < len(states):
        arcs = []
        for symbol in INPUTS:
            next_states, weight = [], 1.0
            for transducer, state in zip(
                cascade, states[len(transitions)], strict=True
            ):
                state, symbol, arc_weight = transducer.step(state, symbol)
                next_states.append(state)
                weight *= arc_weight
            if (destination := tuple(next_states)) not in state_ids:
                state_ids[destination] = len(states)
                states.append(destination)
            arcs.append((state_ids[destination], weight))
        transitions.append(arcs)
    return transitions


def matched_clauses(
    transitions: TransitionTable, symbols: Iterable[int]
) -> Iterator[tuple[int, int, float]]:
    """Yield (start index, STOP index, weight) for each clause with a nonzero weight."""
    state, weight, start = 0, 1.0, 0
    for index, symbol in enumerate(symbols):
        state, arc_weight = transitions[state][symbol]
        if arc_weight != 1.0:
            weight = min(weight * arc_weight, _MAX_CLAUSE_WEIGHT)
        if symbol == STOP:
            if weight:
                yield start, index, weight
            weight, start = 1.0, index + 1
