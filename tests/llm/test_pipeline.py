"""End-to-end corpus pipeline tests, with synthetic documents for each stage to filter out."""

import os
import random

import pytest

import corpus_pipeline
from duecall.llm.token_files import read_token_files
from duecall.session import create_small_dataframe
from tests.llm.corpora import (
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no tokenizer files"
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC, COPY, NEAR_COPY, LEAK = range(1000, 1004)


@pytest.fixture
def folder(spark, tmp_path):
    rng = random.Random(0)
    benchmark_item = generate_words(rng, 30)
    texts = {doc_id: generate_words(rng, 300) for doc_id in range(240)}
    texts[TOXIC] = [*generate_words(rng, 50), "you", "idiot"]
    texts[COPY], texts[NEAR_COPY] = texts[1], apply_random_edits(rng, texts[2], 2)
    texts[LEAK] = generate_words(rng, 50) + apply_random_edits(rng, benchmark_item, 2)
    rows = [
        (n, " ".join(words), "en", "hot" if n % 4 else f"s{n % 12}", 0)
        for n, words in texts.items()
    ]
    rows += [(2000, None, None, "hot", None), (2001, "", "en", "hot", 0)]
    rows.append((None, "x", "en", "hot", 1))
    tables = {
        "documents": with_conflicting_columns(
            create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)
        ),
        "labels": create_small_dataframe(spark, [(0, 0)], "doc_id long, toxic int"),
        "benchmark": create_small_dataframe(
            spark, [(0, " ".join(benchmark_item))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, folder, monkeypatch):
    stage_inputs = []

    def record_inputs(stage):
        def wrapper(spark, documents_df, source_dir):
            stage_inputs.append(
                (
                    documents_df.columns,
                    {row.doc_id: row.source for row in documents_df.collect()},
                )
            )
            return stage(spark, documents_df, source_dir)

        return wrapper

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    output_rows = corpus_pipeline.run(spark, folder).collect()
    columns, (raw, non_toxic, deduplicated, decontaminated, mixed) = zip(*stage_inputs)
    assert all(names == columns[0] for names in columns)
    assert raw.keys() - non_toxic.keys() == {TOXIC, None}
    assert non_toxic.keys() - deduplicated.keys() == {COPY, NEAR_COPY}
    assert deduplicated.keys() - decontaminated.keys() == {LEAK}
    assert list(mixed.values()).count("hot") / len(mixed) == pytest.approx(
        0.5, abs=0.03
    )
    stored_rows = read_token_files(spark, output_rows[0].token_dir).collect()
    assert (
        {row.doc_id for row in output_rows}
        == {row.doc_id for row in stored_rows}
        == mixed.keys()
    )


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = create_small_dataframe(spark, [], DOCUMENTS_SCHEMA)
    assert all(
        stage(spark, empty_df, folder).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
