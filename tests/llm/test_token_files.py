import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricewright.llm import token_files
from pricewright.llm.queries import WORD_TOKENIZER_FILE, get_vocabulary_path
from pricewright.llm.simple8b import pack, unpack
from pricewright.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows

BYTE_TOKENIZER = "byte_bpe_50k.json"
# Runs of token IDs near the maximum value of each slot bit width.
BOUNDARY_VALUES = st.builds(
    lambda bits, offset: max(0, 2**bits - offset), st.integers(0, 32), st.integers(1, 3)
)
TOKEN_RUNS = st.lists(
    st.tuples(BOUNDARY_VALUES, st.sampled_from([1, 1, 2, 7, 130, 600])), max_size=12
)


@given(TOKEN_RUNS, st.floats(0, 1), st.floats(0, 1))
def test_pack_unpack_round_trips_any_range(runs, fraction_a, fraction_b):
    ids = np.array([value for value, length in runs for _ in range(length)], np.int64)
    start, stop = sorted(
        int(fraction * len(ids)) for fraction in (fraction_a, fraction_b)
    )
    packed = pack(ids)
    assert unpack(packed, 0, len(ids)).tolist() == ids.tolist()
    assert unpack(packed, start, stop).tolist() == ids[start:stop].tolist()


def test_pack_chooses_selectors_by_bit_width_and_escapes_outliers():
    assert pack(np.zeros(480, int)).words.tolist() == [0, 0]
    packed = pack(np.array([5, 40_000, *[6] * 18]))
    assert packed.words.tolist() == [4 << 60 | int("6" * 18 + "75", 8)]
    assert packed.escapes.tolist() == [40_000]


@pytest.mark.parametrize("outside", [-1, 2**32])
def test_ids_must_fit_32_bits(outside):
    with pytest.raises(ValueError, match="32-bit"):
        pack(np.array([outside]))


def test_rejects_corrupt_token_file():
    content = TokenFile(
        pa.array([7]), np.array([0, 3]), pack(np.array([1, 2, 3]))
    ).to_bytes()
    assert TokenFile.from_bytes(content).ids(0, 1).tolist() == [1, 2, 3]
    for corrupt_content in (content[:-1], content[:5], b"?" + content[1:]):
        with pytest.raises(ValueError, match="token file"):
            TokenFile.from_bytes(corrupt_content)


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER_FILE, True), (BYTE_TOKENIZER, False)]
)
def test_token_sequence_is_contiguous_across_files(
    spark, tmp_path, monkeypatch, name, by_word
):
    monkeypatch.setattr(token_files, "_TEXT_BYTES_AT_ONCE", 2000)
    session = spark.newSession()
    rng = random.Random(3)
    folder = tmp_path / "with space"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    texts = [*EDGE_CASE_TEXTS, *(prose(rng, 300) for _ in range(30))]
    docs_df = documents(session, list(enumerate(texts))[::-1]).withColumn(
        "ids", F.lit("own")
    )
    manifest_df = write_token_files(
        docs_df, str(folder), get_vocabulary_path(name), 70_000, by_word, 2000
    )
    (folder / "tokens-000000-0000-of-a-lost-task.s8b").write_bytes(b"half written")

    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(name)))
    start = 0
    rows = sorted(read_token_files(session, str(folder)).collect())
    assert manifest_df.count() > 3
    for doc_id, (text, row) in enumerate(zip(texts, rows, strict=True)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000]
        assert row == (doc_id, start, len(ids), ids)
        start += len(ids)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(folder), get_vocabulary_path(name), 1)


def test_task_retry_after_partial_write_produces_same_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "_TEXT_BYTES_AT_ONCE", 2000)
    rng = random.Random(5)
    original_fill_files = token_files._fill_files
    docs_df = documents(spark, [prose(rng, 300) for _ in range(12)])

    def write_and_read(name):
        folder = str(tmp_path / name)
        manifest_df = write_token_files(
            docs_df, folder, get_vocabulary_path(WORD_TOKENIZER_FILE), 1, True, 2000
        )
        return manifest_df.count(), read_token_files(spark, folder)

    def crash_on_first_attempt(batches, ids_per_file):
        for content in original_fill_files(batches, ids_per_file):
            yield content
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)

    _, baseline_df = write_and_read("calm")
    monkeypatch.setattr(token_files, "_fill_files", crash_on_first_attempt)
    n_manifest_files, retried_df = write_and_read("retried")
    assert len(list((tmp_path / "retried").glob("*.s8b"))) > n_manifest_files
    assert_same_rows(retried_df, baseline_df)


def test_word_by_word_mode_rejects_tokenizer_that_encodes_spaces(spark, tmp_path):
    tokenizer_path = get_vocabulary_path(BYTE_TOKENIZER)
    with pytest.raises(ValueError, match="needs whole texts"):
        write_token_files(
            documents(spark, []), str(tmp_path), tokenizer_path, 1, word_by_word=True
        )
