"""Score document toxicity by detecting abusive clauses."""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecall.llm.corpus import select_texts
from duecall.llm.tasks import Columns, map_slices
from duecall.llm.toxicity_grammar import CUE_WORDS, HISTORY_LENGTH, Attack, Cue, grammar
from duecall.llm.toxicity_lexicon import DEFAULT_LEXICON, Lexicon, get_matching_terms

# Terms below this weight only serve to exempt a word from a stem match.
_MIN_WEIGHT = 0.01
# Cap term weights below 1 so that context can always discount a match.
_MAX_WEIGHT = 0.99
_EXCERPT_CONTEXT_CHARS = 200
# Added to every text length so that one ambiguous word cannot inflate a short text's density.
_LENGTH_SMOOTHING = 500
_PROBABILITY_EPSILON = 1e-12
_CUE_BY_WORD = {word: cue for cue, words in CUE_WORDS.items() for word in words.split()}
# Quoted text is kept within its enclosing clause.
_CLAUSE_PATTERN = re.compile(
    r'(?:[^.!?;\n"“„«]++|["“„«][^"“”»\n]{0,400}+["“”»]|["“„«])++'
)
_TOKEN_PATTERN = re.compile(r'[^\W_]+|[,:"“”„«»]')
_SCORE_SCHEMA = (
    "doc_id long, score double, density double, clauses array<struct<clause: string, "
    "word: string, chance: double, kind: string, target: string, negated: boolean, "
    "reported: boolean>>"
)


class DensityEffect(NamedTuple):
    """Adjustment added to a document's log odds: ``base + slope * log(density)``."""

    base: float = 0.0
    slope: float = 0.0


def score_toxicity(
    documents_df: DataFrame,
    lexicon: Lexicon = DEFAULT_LEXICON,
    effect: DensityEffect = DensityEffect(),
) -> DataFrame:
    """Score each document by running the grammar over all its clauses, without a shuffle.

    Returns one row per input row: ``doc_id``, a ``score`` from 0 to 1, the attack ``density``, and
    the matched ``clauses``, each an excerpt with the attributes and probability of its best path.
    Matches are deduplicated by word, keeping the most probable, and then combined by noisy-OR.

    Density is the total attack weight per thousand characters, excluding negated, reported and
    self-directed attacks. Duplicate clauses count once. ``effect`` adjusts the score for density,
    but never below the highest clause probability, so padding a text cannot hide a clear attack.

    Texts with no match, including null or empty ones, score 0. Rows with a null id are dropped.
    """
    triggers = [term for term, weight in lexicon.items() if weight >= _MIN_WEIGHT]
    triggers += CUE_WORDS[Cue.HARM].split()
    # Every accepted path contains a trigger term, so text without one can skip parsing.
    trigger_pattern = "|".join(
        re.escape(term.removesuffix("*")) for term in sorted(triggers)
    )

    def score_batch(batch: pa.RecordBatch) -> Columns:
        texts = pc.utf8_lower(batch["text"])
        best_attacks = [{} for _ in range(len(batch))]
        candidate_indices = np.flatnonzero(
            pc.match_substring_regex(texts, trigger_pattern)
        )
        clause_lists = map(
            _CLAUSE_PATTERN.findall, texts.take(candidate_indices).to_pylist()
        )
        distinct_clauses = [
            list(dict.fromkeys(map(str.strip, doc_clauses)))
            for doc_clauses in clause_lists
        ]
        clauses = pa.array(distinct_clauses, pa.list_(pa.string()))
        weights = np.zeros(len(batch))
        has_trigger = pc.match_substring_regex(clauses.flatten(), trigger_pattern)
        doc_indices = candidate_indices[
            clauses.value_parent_indices().filter(has_trigger).to_numpy()
        ]
        for doc_index, clause in zip(
            doc_indices.tolist(), clauses.flatten().filter(has_trigger).to_pylist()
        ):
            for attack, density_weight in _find_attacks(clause, lexicon):
                weights[doc_index] += density_weight
                if (
                    attack["chance"]
                    > best_attacks[doc_index].setdefault(attack["word"], attack)[
                        "chance"
                    ]
                ):
                    best_attacks[doc_index][attack["word"]] = attack
        attacks_per_doc = [list(by_word.values()) for by_word in best_attacks]
        scores = [
            1.0 - math.prod(1 - attack["chance"] for attack in attacks)
            for attacks in attacks_per_doc
        ]
        densities = (
            1000 * weights / (pc.utf8_length(texts).to_numpy() + _LENGTH_SMOOTHING)
        )
        return [batch["doc_id"], scores, densities, attacks_per_doc]

    scored_df = map_slices(select_texts(documents_df), score_batch, _SCORE_SCHEMA)
    logit = log_odds(F.col("score")) + effect.base + effect.slope * F.log("density")
    adjusted_score = F.greatest(1 / (1 + F.exp(-logit)), F.array_max("clauses.chance"))
    return scored_df.withColumn(
        "score", F.when(F.col("density") > 0, adjusted_score).otherwise(F.col("score"))
    )


def log_odds(probability: Column) -> Column:
    """Return the natural log odds of ``probability``, smoothed to stay finite at 0 and 1."""
    return F.log(
        (probability + _PROBABILITY_EPSILON) / (1 - probability + _PROBABILITY_EPSILON)
    )


def _find_attacks(clause: str, lexicon: Lexicon) -> Iterator[tuple[dict, float]]:
    """Yield the highest-weight match for each word in ``clause`` that can parse as an attack.

    Each match is paired with its weight, or 0 if it is negated, reported or self-directed.
    """
    tokens, lattice, neutral_run_length = [], [], 0
    for token in _TOKEN_PATTERN.finditer(clause):
        cue_weights = _get_cue_weights(token[0], lexicon)
        neutral_run_length = (
            neutral_run_length + 1 if cue_weights.keys() == {Cue.WORD} else 0
        )
        if neutral_run_length <= HISTORY_LENGTH:
            tokens.append(token)
            lattice.append(cue_weights)
    for token, outputs in zip(tokens, grammar().best_outputs(lattice)):
        if attacks := [output for output in outputs if isinstance(output, Attack)]:
            best = max(attacks, key=outputs.get)
            excerpt = clause[
                max(token.start() - _EXCERPT_CONTEXT_CHARS, 0) : token.end()
                + _EXCERPT_CONTEXT_CHARS
            ]
            probability = -math.expm1(-outputs[best])
            match_fields = {
                "clause": excerpt.strip(),
                "word": token[0],
                "chance": probability,
            }
            is_mitigated = best.negated or best.reported or best.target == Cue.SPEAKER
            yield match_fields | best._asdict(), 0.0 if is_mitigated else outputs[best]


def _get_cue_weights(word: str, lexicon: Lexicon) -> dict[Cue, float]:
    """Return the candidate cue classes for ``word``, mapped to their weights."""
    cue_weights = {_CUE_BY_WORD.get(word, Cue.WORD): 1.0}
    term_weight = next(
        (lexicon[term] for term in get_matching_terms(word) if term in lexicon), 0
    )
    if term_weight >= _MIN_WEIGHT:
        cue_weights[Cue.INSULT] = -math.log1p(-min(term_weight, _MAX_WEIGHT))
    return cue_weights
