import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from pricewright.llm import byte_bpe
from pricewright.llm.byte_bpe import ByteBpe
from pricewright.llm.queries import BYTE_RANKS_FILE, get_vocabulary_path
from pricewright.sources.tables import create_small_table
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.mark.parametrize("name", [BYTE_RANKS_FILE, "byte_bpe_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, monkeypatch, name):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_PIECES", 100)
    rng = random.Random(1)
    chars = [
        chr(n)
        for n in range(0x20000)
        if unicodedata.category(chr(n)) not in ("Cn", "Cs")
    ]
    random_texts = [
        "".join(rng.choices([*chars[:400], *"aaee  \n's"], k=200)) for _ in range(100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "".join(chars),
        " a".join(chars[:13_000]),
        "a" * 5001,
        " " * 999,
    ]
    tokenizer = ByteBpe.from_ranks(get_vocabulary_path(name))
    docs = documents(spark, texts).withColumn("ids", F.lit("own"))
    reference_encode = brute_force.byte_bpe(get_vocabulary_path(name))
    for row in tokenizer.decode(tokenizer.encode(docs)).collect():
        assert (row.ids, row.decoded) == (
            reference_encode(row.text),
            (row.text or "").encode(),
        )


def test_lower_ranks_merge_first_and_exact_token_matches_skip_merging(spark):
    tokenizer = ByteBpe([*BYTE_TOKENS, b"bc", b"ab", b"aa", b"xyz"])
    actual = tokenizer.encode(documents(spark, ["abc", "aaa", "xyz", "xyzx"])).select(
        "ids"
    )
    assert_same_rows(actual, [([97, 256],), ([258, 97],), ([259],), (list(b"xyzx"),)])


def test_decode_handles_nulls_and_incomplete_utf8(spark):
    df = create_small_table(
        spark, [(None,), ([0xC3],), ([97, None],)], "ids array<int>"
    )
    assert_same_rows(
        ByteBpe(BYTE_TOKENS).decode(df).select("decoded"), [(b"",), (b"\xc3",), (None,)]
    )


@pytest.mark.parametrize(
    "tokens", [BYTE_TOKENS[1:], [*BYTE_TOKENS, b"a"], [*BYTE_TOKENS, b""]]
)
def test_rejects_invalid_vocabulary(tokens):
    with pytest.raises(ValueError, match="token"):
        ByteBpe(tokens)
