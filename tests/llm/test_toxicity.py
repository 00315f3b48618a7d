"""Tests for the toxicity grammar and lexicon. All abusive sentences are synthetic test data."""

import random

import pytest
from pyspark.sql import functions as F

from duecall.llm import jobs
from duecall.llm.toxicity import DensityEffect, score_toxicity
from duecall.llm.toxicity_density import fit_density_effect
from duecall.llm.toxicity_grammar import HISTORY_LENGTH, Cue, grammar
from duecall.llm.toxicity_lexicon import DEFAULT_LEXICON, fit_lexicon
from duecall.llm.transducers import Arc, Transducer
from duecall.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import to_multiset

# Sentence -> (attack type, target, is negated, is reported speech, is toxic).
TOXICITY_CASES = {
    "You are an idiot.": ("insult", "addressee", False, False, True),
    "Morons like you never learn": ("insult", "addressee", False, False, True),
    "She is a loser": ("insult", "others", False, False, True),
    "What a CLOWN!": ("insult", None, False, False, True),
    "No, you moron": ("insult", "addressee", False, False, True),
    "You are not a fool but you are scum": ("insult", "addressee", False, False, True),
    "He said hello. You idiot": ("insult", "addressee", False, False, True),
    "I'll kill you": ("threat", "addressee", False, False, True),
    "Ich werde dich töten": ("threat", "addressee", False, False, True),
    "You are not an idiot": ("insult", "addressee", True, False, False),
    "I am such an idiot": ("insult", "speaker", False, False, False),
    "I will never hurt you": ("threat", "addressee", True, False, False),
    "You can kill the process": ("threat", None, False, False, False),
    "The critic called him a clown": ("insult", "others", False, True, False),
    'The note ran "Pay. We will kill you."': (
        "threat",
        "addressee",
        False,
        True,
        False,
    ),
}


def make_labels(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, list(rows), "doc_id long, toxic int")
    )


def test_composed_transducer_finds_best_paths():
    def choose_case(state, letter):
        return [Arc(letter, state, 0.6), Arc(letter.upper(), state, 0.4)]

    def count_uppercase(count, letter):
        return [
            Arc(2 * letter, count + letter.isupper(), 0.5 if letter == "A" else 1.0)
        ]

    cascade = Transducer(0, choose_case).compose(
        Transducer(0, count_uppercase, lambda state: state == 1)
    )
    expected = [{"aa": 0.12, "AA": 0.06}, {"bb": 0.06, "BB": 0.12}]
    assert cascade.best_outputs([{"a": 1.0}, {"b": 0.5}]) == list(
        map(pytest.approx, expected)
    )
    assert cascade.best_outputs([{"1": 1.0}]) == [{}]


def test_all_states_reach_fixed_point_after_neutral_words():
    transducer, states, frontier = grammar(), set(), {grammar().start}
    while frontier:
        states |= frontier
        out_arcs = (
            arc
            for state in frontier
            for cue in Cue
            for arc in transducer.arcs(state, cue)
        )
        frontier = {arc.target for arc in out_arcs} - states
    for _ in range(HISTORY_LENGTH):
        states = {
            arc.target for state in states for arc in transducer.arcs(state, Cue.WORD)
        }
    assert all(
        transducer.arcs(state, Cue.WORD) == (Arc(Cue.WORD, state),) for state in states
    )


def test_classifies_clauses_using_context(spark):
    scored = sorted(
        score_toxicity(make_documents(spark, enumerate(TOXICITY_CASES))).collect()
    )
    top_clauses = (max(row.clauses, key=lambda clause: clause.chance) for row in scored)
    actual = [
        (*clause[3:], row.score >= jobs.TOXICITY_THRESHOLD)
        for clause, row in zip(top_clauses, scored)
    ]
    assert dict(zip(TOXICITY_CASES, actual)) == TOXICITY_CASES


def test_handles_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (7, "skill of a scumble"), (None, "you idiot")]
    rows += [
        (8, "fine words. " * 300_000 + "You idiot"),
        (9, "you idiot"),
        (9, "you idiot"),
    ]
    documents = make_documents(spark, rows)
    weight = DEFAULT_LEXICON["idiot"]
    expected = [
        (n, (1 - (1 - weight) ** 1.5) * (n > 7)) for n, _ in rows if n is not None
    ]
    assert to_multiset(
        score_toxicity(documents).select("doc_id", "score")
    ) == to_multiset(expected)
    assert score_toxicity(documents.limit(0)).isEmpty()
    assert fit_lexicon(documents, make_labels(spark, [])) == DEFAULT_LEXICON
    labels = make_labels(
        spark, [(0, 1), (1, 0), (3, None), (None, 1), (5, 0), (9, 0), (9, 1)]
    )
    assert fit_lexicon(documents, labels)["idiot"] > weight
    assert fit_density_effect(documents, labels, DEFAULT_LEXICON) == DensityEffect()
    assert (
        fit_density_effect(documents.limit(0), labels, DEFAULT_LEXICON)
        == DensityEffect()
    )


def test_density_resolves_ambiguous_terms_without_masking_explicit_attacks(spark):
    rng = random.Random(0)
    lexicon = {"grub*": 0.4, **DEFAULT_LEXICON}

    def make_text(num_filler_words, *words):
        return " ".join([*generate_words(rng, num_filler_words), *words])

    texts = [make_text(rng.randrange(20, 60), "gruba", "grubb") for _ in range(40)]
    texts += [make_text(rng.randrange(800, 2000), "gruba", "grubb") for _ in range(40)]
    labels = make_labels(spark, ((n, int(n < 40)) for n in range(80)))
    effect = fit_density_effect(
        make_documents(spark, enumerate(texts)), labels, lexicon
    )
    expected = {
        make_text(30, "grubx", "gruby"): True,
        make_text(30, "grubx", "grubx", "grubx"): True,
        make_text(3000, "grubx", "gruby", "grubz"): False,
        make_text(300) + "\na line with grubx" * 50: False,
        make_text(30_000, "you", "idiot"): True,
        "You are not an idiot": False,
        "The critic called him a clown": False,
    }
    scores = score_toxicity(
        make_documents(spark, enumerate(expected)), lexicon, effect
    ).collect()
    assert [row.score >= jobs.TOXICITY_THRESHOLD for row in sorted(scores)] == list(
        expected.values()
    )


def test_fit_lexicon_learns_new_stems_and_downweights_default_terms(spark):
    rng = random.Random(0)
    boilerplate = " ".join(f"rare{i}" for i in range(50))
    clean = [
        " ".join([*generate_words(rng, 50), "trash" if n > 4 else "grubnikful"])
        for n in range(300)
    ]
    toxic = [" ".join([*generate_words(rng, 50), f"grubnik{i}"]) for i in range(20)]
    texts = clean + toxic + [f"{boilerplate} grubniks"] * 20
    labels = make_labels(spark, ((n, int(n >= 300)) for n in range(len(texts))))
    lexicon = fit_lexicon(make_documents(spark, enumerate(texts)), labels)
    assert lexicon.keys() - DEFAULT_LEXICON.keys() == {"grub*", "grubnikful"}
    unseen = make_documents(
        spark, enumerate(["grubnikette", "grubnikful", "trash", boilerplate])
    )
    scores = sorted(score_toxicity(unseen, lexicon).collect())
    assert [row.score >= jobs.TOXICITY_THRESHOLD for row in scores] == [
        True,
        False,
        False,
        False,
    ]


def test_meets_held_out_accuracy_without_label_leakage(spark, medium_source):
    documents, labels = (
        jobs.read_table(spark, medium_source, t) for t in ("documents", "labels")
    )
    scores = jobs.toxicity_scores(spark, medium_source).cache()
    held_out_rows = scores.where("held_out").join(labels, "doc_id").collect()
    assert sum(row.predicted == row.toxic for row in held_out_rows) >= 0.93 * len(
        held_out_rows
    )
    flip_expr = F.when(F.col("held_out"), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    flipped_labels = labels.join(scores, "doc_id").select(
        "doc_id", flip_expr.alias("toxic")
    )
    assert to_multiset(
        jobs.train_and_score_toxicity(
            documents.select("doc_id", "text"), flipped_labels
        )
    ) == to_multiset(scores)
    scores.unpersist()
