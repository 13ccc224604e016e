import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricewright.llm import fingerprints
from pricewright.llm.fingerprints import (
    Fingerprinter,
    fingerprint_documents,
    fingerprint_similarity,
)
from pricewright.sources.tables import create_small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, prose

RNG = random.Random(6)
TEXTS = [prose(RNG, n_words) for n_words in (600, 600, 30_000)]


@pytest.fixture(scope="module")
def fingerprinter(spark):
    return Fingerprinter.fit(documents(spark, TEXTS))


def test_fit_counts_every_window_in_corpus(fingerprinter):
    assert sum(fingerprinter.window_counts) == sum(
        len(text.encode()) - 31 for text in TEXTS
    )


def test_selects_frequent_local_rank_minima_as_features(fingerprinter, monkeypatch):
    monkeypatch.setattr(fingerprints, "_BYTES_AT_ONCE", 100)
    data = TEXTS[0].encode()
    windows = fingerprints._ByteWindows(pa.array(TEXTS[:1]))
    histograms = [
        Counter(data[start : start + 32]).values() for start in range(len(data) - 31)
    ]
    entropies = [
        -sum(n / 32 * math.log2(n / 32) for n in counts) * 200 for counts in histograms
    ]
    np.testing.assert_allclose(windows.entropies[: len(entropies)], entropies, atol=1.1)

    ranks = fingerprinter.ranks()[windows.entropies[: len(entropies)]]
    neighborhoods = (
        range(max(0, i), min(len(ranks), i + 32)) for i in range(-31, len(ranks))
    )
    minima_counts = Counter(
        min(starts, key=ranks.__getitem__) for starts in neighborhoods
    )
    actual = windows._features(np.append(fingerprinter.ranks(), 1001).astype(np.int32))
    assert actual.tolist() == [
        start for start, count in minima_counts.items() if count >= 8
    ]


def test_identical_texts_have_identical_digests_regardless_of_row_position(spark):
    texts = [*EDGE_CASE_TEXTS, *TEXTS, "=" * 5000]
    docs = documents(spark, texts + texts[::-1]).withColumn("fingerprint", F.lit("old"))
    digests = {
        (row.text, row.fingerprint) for row in fingerprint_documents(docs).collect()
    }
    n_filters = {text: len(digest) / 256 for text, digest in digests}
    assert (
        len(digests) == len(texts)
        and len({digest for _, digest in digests}) == len(texts) - 1
    )
    assert [n_filters[text] for text in (None, "", "x", "=" * 5000)] == [0, 0, 1, 1]
    assert n_filters[TEXTS[2]] > 20
    assert fingerprint_documents(docs.limit(0)).count() == 0


def test_similarity_reflects_content_overlap(spark, fingerprinter):
    base, unrelated, long_text = TEXTS
    cases = [
        (base, base, 1, 1),
        (None, "", 1, 1),
        ("", base, 0, 0),
        (base, apply_random_edits(RNG, base, 5), 0.85, 0.99),
        (base, "shifted by a few bytes " + base, 0.9, 1),
        (base, base[: len(base) // 2] + unrelated[: len(base) // 2], 0.35, 0.65),
        (long_text, unrelated + long_text, 0.5, 1),
        (base, unrelated, 0, 0.1),
        ("short", long_text, 0, 0.1),
    ]
    pairs = create_small_table(
        spark, cases, "a string, b string, low double, high double"
    ).coalesce(1)
    digests = pairs.withColumns({name: fingerprinter.digest(name) for name in "ab"})
    for row in digests.select(
        "low",
        "high",
        fingerprint_similarity("a", "b"),
        fingerprint_similarity("b", "a"),
    ).collect():
        assert row.low <= row[2] <= row.high and row[2] == pytest.approx(row[3])
