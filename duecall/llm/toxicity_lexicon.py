"""Learn abusive terms and their weights from labelled documents.

First, term counts identify word families (single words, or stems with any suffix) that are
significantly overrepresented in toxic documents. The weights of their members are then fitted
jointly, using the same noisy-OR independence assumption as scoring.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecall.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    is_run_start,
)
from duecall.llm.corpus import select_texts
from duecall.llm.superminhash import build_shingle_sets
from duecall.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    map_slices,
    slice_by_bytes,
)
from duecall.sources.scratch import scratch_tables

# Maps each term (a lowercase word, or a stem ending in "*") to a weight from 0 to 1. When several
# terms match a word, the most specific one takes precedence.
Lexicon = Mapping[str, float]

# Seed list of common English insults. Fitting reweights them and adds terms from other languages.
INSULTS = (
    "asshole bastard bitch clown coward cretin dickhead disgusting dumb dumbass fool freak idiot "
    "idiots imbecile jerk loser losers moron morons pathetic scum scumbag slut stupid trash vermin "
    "whore worthless"
).split()

MAX_EXAMPLES = 200_000

_STEM_LENGTHS = range(8, 3, -1)
_MAX_WORD_LENGTH = 40
# Maximum number of distinct words that one document contributes to a stem's count.
_MAX_SUFFIXES = 3

# Prior probability of being abusive for a seed word, a word with an abusive stem, and any other
# term, respectively.
_LISTED_PRIOR = 0.9
_MEMBER_PRIOR = 0.5
_UNLISTED_PRIOR = 0.001
# Assumed rate at which an abusive term occurs in clean documents, relative to a neutral term.
_LEAK_RATE = 0.2
# Prior probability that an abusive word makes its document toxic, with a pseudocount of one.
_DEFAULT_STRENGTH = 0.97
# Pseudocount used to smooth each word's strength towards that of its family.
_FAMILY_EXAMPLES = 20
_EM_ITERATIONS = 100
_MIN_PROBABILITY = 0.05

DEFAULT_LEXICON: Lexicon = dict.fromkeys(INSULTS, _LISTED_PRIOR * _DEFAULT_STRENGTH)


def get_matching_terms(word: str) -> list[str]:
    """Return the terms that match ``word``, most specific first."""
    return [
        word,
        *(f"{word[:length]}*" for length in _STEM_LENGTHS if length <= len(word)),
    ]


def sample_labels(labels_df: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` document ids, each marked ``toxic`` if any of its labels is."""
    return (
        labels_df.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max(F.col("toxic").cast("int")) > 0).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )


def fit_lexicon(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 20_000,
) -> Lexicon:
    """Reweight the seed terms and learn new ones from ``labels_df`` (``doc_id``, ``toxic``).

    To keep harmless words out, examples are deduplicated and a new family is added only if it is
    the strongest evidence in at least one toxic document. The texts are never shuffled.

    Null labels are ignored, and the highest label is used when a document has several. Returns
    :data:`DEFAULT_LEXICON` unless both classes are present.

    Args:
        max_examples: Maximum number of labelled documents to train on, sampled by ``doc_id`` hash.
            Their abusive words are collected to the driver for fitting.
        max_terms: Maximum number of top-ranked terms to consider as families.
    """
    sample_df = sample_labels(labels_df, max_examples)
    with scratch_tables(documents_df.sparkSession) as materialize:
        texts_df = select_texts(documents_df)
        deduped_df = materialize(
            _deduplicate_examples(
                texts_df.join(F.broadcast(materialize(sample_df)), "doc_id")
            )
        )
        examples_df = texts_df.join(F.broadcast(deduped_df), "doc_id")
        n_total, n_toxic = examples_df.agg(F.count("*"), F.count_if("toxic")).first()
        if n_toxic in (0, n_total):
            return DEFAULT_LEXICON
        term_probs = _find_candidate_terms(examples_df, n_toxic / n_total, max_terms)
        selected_terms = _find_strongest_terms(
            examples_df.where("toxic"), list(term_probs)
        )
        families = {term: term_probs[term] for term in selected_terms} | dict.fromkeys(
            INSULTS, _LISTED_PRIOR
        )
        return {
            **DEFAULT_LEXICON,
            **_fit_term_weights(
                _collect_family_words(examples_df, families),
                families,
                n_toxic / n_total,
            ),
        }


class _Vocabulary:
    """Distinct words per text, as text indices (``owners``) and ``words`` indices (``numbers``)."""

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pN]+")
        dict_encoded = tokens.flatten().dictionary_encode()
        self.words = dict_encoded.dictionary
        word_indices = dict_encoded.indices.to_numpy()
        self._lengths = pc.utf8_length(self.words).to_numpy()
        is_word = ((self._lengths > 0) & (self._lengths <= _MAX_WORD_LENGTH))[
            word_indices
        ]
        pairs = np.sort(
            (tokens.value_parent_indices().to_numpy() << 32 | word_indices)[is_word]
        )
        self.owners, self.numbers = np.divmod(pairs[is_run_start(pairs)], 2**32)

    def terms(self) -> Iterator[pa.Array]:
        """Yield the words, then their stems of each length (null where a word is too short)."""
        yield self.words
        for length in _STEM_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(self.words, 0, length)
            stems = pc.binary_join_element_wise(prefixes, "*", "")
            yield pc.if_else(self._lengths >= length, stems, None)

    def ranks(self, ranked_terms: list[str]) -> np.ndarray:
        """Return the best matching term's rank per (text, word), or ``len(ranked_terms)`` if none."""
        term_ranks = (
            pc.index_in(terms, pa.array(ranked_terms, pa.string()))
            for terms in self.terms()
        )
        return pc.min_element_wise(*term_ranks, len(ranked_terms)).to_numpy()[
            self.numbers
        ]


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Keep one ``doc_id`` per label and MinHash, dropping duplicates and most near-duplicates."""

    def compute_min_hashes(batch: pa.RecordBatch) -> Columns:
        shingles, sizes = build_shingle_sets(batch["text"], 5)
        min_hashes = np.zeros(len(batch), np.uint64)
        min_hashes[sizes > 0] = np.minimum.reduceat(
            shingles, counts_to_offsets(sizes)[:-1][sizes > 0]
        )
        return [batch["doc_id"], batch["toxic"], min_hashes.view(np.int64)]

    hashed_df = map_slices(
        examples_df, compute_min_hashes, "doc_id long, toxic boolean, least long"
    )
    return (
        hashed_df.groupBy("least", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("least")
    )


def _log_odds[T: (float, Column)](
    prior: float, n_toxic: T, n_clean: T, base_rate: float
) -> T:
    """Return the log odds that a term is abusive rather than neutral (toxic at ``base_rate``)."""
    toxic_ratio = (1 - _LEAK_RATE * (1 - base_rate)) / base_rate
    clean_ratio = _LEAK_RATE
    return (
        math.log(prior / (1 - prior))
        + n_toxic * math.log(toxic_ratio)
        + n_clean * math.log(clean_ratio)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial counts per term: toxic occurrences, clean occurrences and toxic documents."""
    for chunk in (
        chunk
        for batch in batches
        for chunk in slice_by_bytes(batch, limit=2 * SLICE_BYTES)
    ):
        vocab = _Vocabulary(chunk["text"])
        labels = np.array(chunk["toxic"])
        for terms in map(pc.dictionary_encode, vocab.terms()):
            term_indices = terms.indices.fill_null(-1).to_numpy()[vocab.numbers]
            pairs, suffix_counts = np.unique_counts(
                (vocab.owners << 32 | term_indices)[term_indices >= 0]
            )
            doc_indices, term_indices = np.divmod(pairs, 2**32)
            is_toxic = labels[doc_indices]
            suffix_counts = np.minimum(suffix_counts, _MAX_SUFFIXES)
            count_columns = (
                suffix_counts * is_toxic,
                suffix_counts * ~is_toxic,
                is_toxic,
            )
            distinct_terms = terms.dictionary
            yield [
                distinct_terms,
                *(
                    np.bincount(term_indices, counts, len(distinct_terms))
                    for counts in count_columns
                ),
            ]


def _find_candidate_terms(
    examples_df: DataFrame, base_rate: float, limit: int
) -> dict[str, float]:
    """Map the top terms in multiple toxic examples to their abuse probability, highest first."""
    schema = "term string, toxic float, clean float, toxic_examples float"
    log_odds = _log_odds(_UNLISTED_PRIOR, F.sum("toxic"), F.sum("clean"), base_rate)
    top_terms_df = (
        map_partitions(examples_df, _count_terms, schema)
        .groupBy("term")
        .agg(
            log_odds.alias("log_odds"), F.sum("toxic_examples").alias("toxic_examples")
        )
        .where(
            (F.col("log_odds") > math.log(_MIN_PROBABILITY))
            & (F.col("toxic_examples") > 1)
        )
        .orderBy(F.desc("log_odds"), F.length("term"), "term")
        .limit(limit)
    )
    return {row.term: _sigmoid(row.log_odds) for row in top_terms_df.collect()}


def _find_strongest_terms(examples_df: DataFrame, ranked_terms: list[str]) -> set[str]:
    """Return the terms that are the top-ranked match in at least one example."""

    def find_best_ranks(batch: pa.RecordBatch) -> Columns:
        vocab = _Vocabulary(batch["text"])
        best_ranks = np.full(len(batch), len(ranked_terms))
        np.minimum.at(best_ranks, vocab.owners, vocab.ranks(ranked_terms))
        return [best_ranks[best_ranks < len(ranked_terms)]]

    best_ranks_df = map_slices(examples_df, find_best_ranks, "rank long").distinct()
    return {ranked_terms[row.rank] for row in best_ranks_df.collect()}


def _collect_family_words(
    examples_df: DataFrame, families: Lexicon
) -> list[tuple[bool, list[str]]]:
    """Collect the label and matching words of each example with a word in ``families``."""

    def extract_family_words(batch: pa.RecordBatch) -> Columns:
        vocab = _Vocabulary(batch["text"])
        is_match = vocab.ranks(list(families)) < len(families)
        counts = np.bincount(vocab.owners[is_match], minlength=len(batch))
        return [
            batch["toxic"],
            to_list_array(vocab.words.take(vocab.numbers[is_match]), counts),
        ]

    words_df = map_slices(
        examples_df, extract_family_words, "toxic boolean, words array<string>"
    )
    return sorted(
        words_df.where(F.size("words") > 0)
        .select("toxic", F.sort_array("words"))
        .collect()
    )


def _fit_term_weights(
    examples: list[tuple[bool, list[str]]], families: Lexicon, base_rate: float
) -> Lexicon:
    """Weight each term by its probability of being abusive times its noisy-OR strength.

    Words that occur in only one example are pooled under their stem, which provides an estimate
    for unseen words with that stem.
    """
    word_counts = Counter(word for _, words in examples for word in words)
    family_by_word = {
        word: next(filter(families.__contains__, get_matching_terms(word)))
        for word in word_counts
    }
    term_by_word = {
        word: word if count > 1 else family_by_word[word]
        for word, count in word_counts.items()
    }
    occurrences = np.array(
        [term_by_word[word] for _, words in examples for word in words], object
    )
    terms, term_indices = np.unique_inverse(occurrences)
    doc_indices = counts_to_parent_indices(
        np.array([len(words) for _, words in examples], np.int64)
    )
    is_toxic = np.array([label for label, _ in examples], bool)[doc_indices]

    def estimate_abuse_probability(term: str, n_toxic: float, n_clean: float) -> float:
        if term.endswith("*"):
            return families[term] * (n_toxic + _MEMBER_PRIOR) / (n_toxic + n_clean + 1)
        if term in INSULTS:
            return _sigmoid(_log_odds(_LISTED_PRIOR, n_toxic, n_clean, base_rate))
        member_prob = _sigmoid(_log_odds(_MEMBER_PRIOR, n_toxic, n_clean, base_rate))
        return families[family_by_word[term]] * member_prob

    counts = (np.bincount(term_indices, mask) for mask in (is_toxic, ~is_toxic))
    term_probs = np.array(list(map(estimate_abuse_probability, terms, *counts)))
    _, family_indices = np.unique_inverse(
        [family_by_word.get(term, term) for term in terms]
    )
    strengths = _estimate_strengths(
        doc_indices, term_indices, is_toxic, term_probs, family_indices
    )
    return dict(zip(terms, (term_probs * strengths).tolist()))


def _estimate_strengths(
    doc_indices: np.ndarray,
    term_indices: np.ndarray,
    is_toxic: np.ndarray,
    term_probs: np.ndarray,
    family_indices: np.ndarray,
) -> np.ndarray:
    """Estimate each term's probability of making a document toxic, by expectation-maximisation.

    The first three arrays have one entry per occurrence, the others one per term. A toxic example
    credits each of its terms with its activation probability. Terms in a family share evidence.
    """
    term_counts = np.bincount(term_indices)
    strengths = np.full(len(term_probs), _DEFAULT_STRENGTH)
    for _ in range(_EM_ITERATIONS):
        doc_probs = -np.expm1(
            np.bincount(doc_indices, np.log1p(-(term_probs * strengths)[term_indices]))
        )
        responsibilities = strengths[term_indices] / np.maximum(
            doc_probs[doc_indices], strengths[term_indices]
        )
        expected_counts = np.bincount(term_indices, is_toxic * responsibilities)
        family_strengths = (
            np.bincount(family_indices, term_probs * expected_counts)
            + _DEFAULT_STRENGTH
        )
        family_strengths /= np.bincount(family_indices, term_probs * term_counts) + 1
        strengths = (
            expected_counts + _FAMILY_EXAMPLES * family_strengths[family_indices]
        ) / (term_counts + _FAMILY_EXAMPLES)
    return strengths


def _sigmoid(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2
