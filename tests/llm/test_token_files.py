"""Round-trip tests for Elias-Fano encoding and token files."""

import io
import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duecall.llm import jobs
from duecall.llm.elias_fano import EliasFano
from duecall.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_words
from tests.support import to_multiset, read_table

TOKENIZER_EDGE_CASES = [
    "It's <|endoftext|> a<|startoftext|>b",
    "ΟΔΟΣ Σ İ ́x a b\x85c 12.5% 'll 've",
]


def get_tokenizer_path(name=jobs.TOKENIZER_FILE):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_token_rows(rows, name=jobs.TOKENIZER_FILE, end_id=1):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rows = sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)), st.integers(1, 300))
def test_elias_fano_round_trips_sorted_sequences(values, repeats):
    values = sorted(values * repeats)
    encoded = EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    assert (
        EliasFano.read(io.BytesIO(encoded)).select(np.arange(len(values))).tolist()
        == values
    )


def test_elias_fano_size_is_near_optimal():
    values = np.random.default_rng(0).integers(1, 2000, 100_000).cumsum()
    sequence = EliasFano.encode(values)
    assert 8 * len(sequence.to_bytes()) / len(values) < np.log2(1000) + 2.2
    assert (
        sequence.select([99_999, 0, 256]).tolist() == values[[99_999, 0, 256]].tolist()
    )
    with pytest.raises(IndexError):
        sequence.select([100_000])
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(values[::-1])


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [(jobs.TOKENIZER_FILE, True, 1), ("byte_bpe_50k.json", False, 70_000)],
)
def test_edge_case_rows_round_trip(spark, out, name, by_word, end_id):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + TOKENIZER_EDGE_CASES),
        (3, "one"),
        (3, "again"),
        (None, "lost"),
    ]
    rows += [(-(2**63), "least"), (2**63 - 1, "greatest")]
    write_token_files(
        make_documents(spark, rows), str(out), get_tokenizer_path(name), end_id, by_word
    )
    assert to_multiset(read_token_files(spark, str(out))) == to_multiset(
        expected_token_rows(rows, name, end_id)
    )


def test_full_shards_roll_over_and_support_random_access(spark, out, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(generate_words(rng, 30)))
        for doc_id in rng.sample(range(10**6), 200)
    ]
    documents = make_documents(spark, rows)
    manifest = write_token_files(
        documents, str(out), get_tokenizer_path(), 1, ids_per_shard=3000
    )
    # Simulate a partial file left by a lost executor.
    (out / "00000000-000000-unfinished.ids").write_bytes(b"half")
    expected = expected_token_rows(rows)
    assert to_multiset(read_token_files(spark, str(out))) == to_multiset(expected)
    shards = [
        TokenShard(str(out), row.shard) for row in manifest.orderBy("start").collect()
    ]
    assert len(shards) > 3
    assert [ids.tolist() for shard in shards for ids in shard] == [
        row[3] for row in expected
    ]


def test_rejects_incompatible_tokenizer_and_handles_empty_input(spark, out):
    empty_df = make_documents(spark, [])
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            empty_df, str(out), get_tokenizer_path("byte_bpe_50k.json"), 1, by_word=True
        )
    assert jobs.export_tokens(empty_df, str(out)).isEmpty()


def test_job_reports_checksums_from_token_files(spark, small_source):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table(small_source, "documents")
    ]
    expected = [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4")))
        for row in expected_token_rows(rows)
    ]
    assert to_multiset(jobs.tokenized_documents(spark, small_source)) == to_multiset(
        expected
    )
