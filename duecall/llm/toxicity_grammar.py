"""Grammar for detecting abusive clauses, composed from five weighted finite-state transducers.

The composed transducer reads a clause's word classes and rewrites exactly one word as an
:class:`Attack`. The insult and threat transducers propose that word. The target, negation and
reported-speech transducers annotate it from its context and adjust its weight. A path of weight
``w`` corresponds to a probability of ``1 - exp(-w)`` that the clause is toxic.

Countdown states track how many more words a cue remains in scope.
"""

from collections.abc import Iterator
from enum import StrEnum, auto
from functools import cache, reduce
from typing import NamedTuple

from duecall.llm.transducers import Arc, Transducer


class Cue(StrEnum):
    """Word classes recognized by the grammar."""

    WORD = auto()
    INSULT = auto()
    HARM = auto()
    INTENT = auto()
    ADDRESSEE = auto()
    OTHERS = auto()
    SPEAKER = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()


class Attack(NamedTuple):
    """Annotation for the trigger word of an abusive clause."""

    kind: str
    target: Cue | None = None
    negated: bool = False
    reported: bool = False


# Words in each cue class. Four-line entries list English, German, French and Spanish, in order.
CUE_WORDS = {
    Cue.HARM: (
        "behead choke hurt kill lynch murder punch rape shoot slaughter stab strangle torture "
        "erschießen erschlagen erstechen töte töten umbringen "
        "étrangler frapper poignarder tuer "
        "apuñalar estrangular golpear matar mataré"
    ),
    Cue.INTENT: (
        "going gonna ll shall should wanna want will "
        "sollte werde werden "
        "allons vais veux "
        "quiero vamos voy"
    ),
    Cue.ADDRESSEE: (
        "you your yourself yourselves "
        "dein deine dich dir du euch "
        "te toi tu vous "
        "ti tú usted ustedes vosotros"
    ),
    Cue.OTHERS: (
        "everyone he her him people she them they "
        "ihm ihn leute sie "
        "elle elles eux il ils lui "
        "él ella ellas ellos gente"
    ),
    Cue.SPEAKER: "am m myself bin mich suis soy",
    Cue.NEGATION: (
        "ain aren cannot didn doesn don isn neither never no nobody nor not wasn weren won wouldn "
        "kein keine keinen nicht nie niemals "
        "aucun jamais pas "
        "jamás ni ningún nunca"
    ),
    Cue.REPORT: (
        "according alleged called claimed claims quoted reported said says shouted told wrote "
        "behauptete nannte sagt sagte schrieb "
        "déclaré disait dit selon traité "
        "dice dijo escribió llamó según"
    ),
    Cue.QUOTE: '" “ ” „ « »',
    Cue.PAUSE: ", : but aber sondern mais pero",
}

_CONTEXT_WINDOW = 4
# After this many consecutive neutral words all countdowns have expired, so more change no state.
HISTORY_LENGTH = _CONTEXT_WINDOW + 1
_NO_INTENT_WEIGHT = 0.5
_NEGATION_WEIGHT = 0.08
_REPORTED_SPEECH_WEIGHT = 0.2
# Weights by attack kind and target. Violent verbs without a target are mostly harmless.
_TARGET_WEIGHTS = {
    "insult": {Cue.ADDRESSEE: 1.5, Cue.OTHERS: 1.25, None: 1.0, Cue.SPEAKER: 0.2},
    "threat": {Cue.ADDRESSEE: 3.0, Cue.OTHERS: 2.0, None: 0.05, Cue.SPEAKER: 0.3},
}
_PERSON_CUES = (Cue.ADDRESSEE, Cue.OTHERS, Cue.SPEAKER)

Symbol = Cue | Attack


@cache
def grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported-speech transducers, in order."""
    return reduce(
        Transducer.compose,
        [
            Transducer(False, _insult_arcs),
            Transducer(0, _threat_arcs, accepts=lambda intent: intent is None),
            Transducer(
                (None, None, 0), _target_arcs, accepts=lambda state: state[0] is None
            ),
            Transducer(0, _negation_arcs),
            Transducer((False, False), _reported_speech_arcs),
        ],
    )


def _insult_arcs(has_attack: bool, cue: Cue) -> Iterator[Arc]:
    """Tag at most one abusive term as the attack."""
    yield Arc(cue, has_attack)
    if cue == Cue.INSULT and not has_attack:
        yield Arc(Attack("insult"), True)


def _threat_arcs(intent: int | None, symbol: Symbol) -> Iterator[Arc]:
    """Tag a violent verb as the attack if no insult is tagged; the post-attack state is ``None``."""
    if isinstance(symbol, Attack):
        if intent is not None:
            yield Arc(symbol, None)
    elif intent is None:
        yield Arc(symbol, None)
    else:
        yield Arc(
            symbol, _CONTEXT_WINDOW if symbol == Cue.INTENT else max(intent - 1, 0)
        )
        if symbol == Cue.HARM:
            yield Arc(Attack("threat"), None, 1.0 if intent else _NO_INTENT_WEIGHT)


def _target_arcs(
    state: tuple[Cue | None, Cue | None, int], symbol: Symbol
) -> Iterator[Arc]:
    """Resolve the attack's target to a person mentioned shortly before or after it."""
    expected_target, last_person, reach = state
    idle_state = (None, None, 0)
    if expected_target:
        if symbol == expected_target:
            yield Arc(symbol, idle_state)
        elif reach > 1 and symbol != Cue.PAUSE:
            yield Arc(symbol, (expected_target, None, reach - 1))
    elif isinstance(symbol, Attack):
        weights = _TARGET_WEIGHTS[symbol.kind]
        # A pronoun before a verb is its object only if it follows the intent cue.
        preceding_target = (
            last_person if symbol.kind == "insult" or reach > _CONTEXT_WINDOW else None
        )
        yield Arc(
            symbol._replace(target=preceding_target),
            idle_state,
            weights[preceding_target],
        )
        for person in _PERSON_CUES:
            yield Arc(
                symbol._replace(target=person), (person, None, 2), weights[person]
            )
    elif symbol == Cue.INTENT:
        yield Arc(symbol, (None, None, _CONTEXT_WINDOW + 1))
    elif symbol in _PERSON_CUES:
        yield Arc(symbol, (None, symbol, max(reach, _CONTEXT_WINDOW)))
    else:
        yield Arc(
            symbol,
            (None, last_person, reach - 1) if last_person and reach > 1 else idle_state,
        )


def _negation_arcs(reach: int, symbol: Symbol) -> Iterator[Arc]:
    """Downweight an attack that closely follows a negation, unless a pause separates them."""
    if isinstance(symbol, Attack):
        yield Arc(
            symbol._replace(negated=reach > 0), 0, _NEGATION_WEIGHT if reach else 1.0
        )
    else:
        yield Arc(
            symbol,
            {Cue.NEGATION: _CONTEXT_WINDOW, Cue.PAUSE: 0}.get(
                symbol, max(reach - 1, 0)
            ),
        )


def _reported_speech_arcs(state: tuple[bool, bool], symbol: Symbol) -> Iterator[Arc]:
    """Downweight an attack that appears in quotes or after a reporting verb."""
    is_reported, in_quotes = state
    if isinstance(symbol, Attack) and (is_reported or in_quotes):
        yield Arc(symbol._replace(reported=True), state, _REPORTED_SPEECH_WEIGHT)
    else:
        yield Arc(
            symbol,
            (is_reported or symbol == Cue.REPORT, in_quotes != (symbol == Cue.QUOTE)),
        )
