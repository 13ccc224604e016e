"""Small synthetic test corpora. All addresses, credentials and insults in these tests are fake."""

import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq

from pricewright.sources.tables import create_small_table

SYLLABLES = ["ta", "re", "lo", "mi", "ne", "sa", "ku", "di", "ér", "on"]
INSULTS = ["blockhead", "nitwit", "wretch", "buffoon"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "Two WORDS",
    "two\twords ",
    "\N{NO-BREAK SPACE}É é e\N{COMBINING ACUTE ACCENT} \x00\x1f \N{GRINNING FACE} 漢字 ΟΔΟΣ",
    "it's <|endoftext|> we'll  \n\n 12345",
]


def prose(chance, n_words):
    words = [
        "".join(chance.choices(SYLLABLES, k=chance.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        word + chance.choice([""] * 12 + [",", ".", ".\n"]) for word in words
    )


def junk(chance, n_words):
    words = prose(chance, n_words).split()
    return chance.choice(
        [
            "!! ".join(words).upper(),
            " | ".join(words),
            " ".join(word for word in words[: n_words // 10] for _ in range(10)),
        ]
    )


def insert_words(chance, text, words_to_insert):
    words = text.split(" ")
    for word in words_to_insert:
        words.insert(chance.randrange(len(words) + 1), word)
    return " ".join(words)


def apply_random_edits(chance, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        words[chance.randrange(len(words))] = prose(chance, 1)
    return " ".join(words)


def documents(spark, texts):
    """Create a documents DataFrame from (doc_id, text) pairs or plain texts indexed from 0."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return create_small_table(spark, rows, "doc_id bigint, text string").coalesce(2)


def digest(text):
    return sha256(text.encode()).hexdigest()


def make_edge_case_corpus():
    """Return documents, labels and benchmark items with nulls, duplicates and a very long text."""
    rng, docs, labels = random.Random(7), [], []
    for doc_id in range(300):
        is_high_quality = doc_id % 5 != 0
        is_toxic = doc_id % 3 == 0
        text = (prose if is_high_quality else junk)(rng, rng.randint(60, 160))
        docs.append(
            (doc_id, insert_words(rng, text, rng.choices(INSULTS, k=3 * is_toxic)))
        )
        labels.append((doc_id, int(is_high_quality), int(is_toxic)))
    benchmark_items = [
        (9, prose(rng, 30)),
        (10, prose(rng, 30)),
        (None, "two, words"),
        (11, None),
    ]
    duplicate_text = docs[1][1]
    extra_texts = [
        *EDGE_CASE_TEXTS,
        duplicate_text,
        apply_random_edits(rng, duplicate_text, 1),
        f"{prose(rng, 70)} {benchmark_items[0][1]} {prose(rng, 40)} {benchmark_items[1][1]}",
        f"{prose(rng, 90)} password=hunter2hunter2 {prose(rng, 30)} ada@example.org",
        f"{prose(rng, 60_000)} {duplicate_text}",
    ]
    docs += [
        *enumerate(extra_texts, start=300),
        docs[2],
        (4, duplicate_text),
        (None, duplicate_text),
        (None, None),
    ]
    labels = [
        *labels[:200],
        labels[0],
        (1, 0, 1),
        (200, None, None),
        (None, 1, 1),
        (999, 0, 0),
    ]
    return docs, labels, [*benchmark_items, benchmark_items[0]]


def write_corpus(output_dir, docs, labels, benchmark_items):
    def write(name, rows, **column_types):
        records = [dict(zip(column_types, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            output_dir / f"{name}.parquet",
        )

    int64, string = pa.int64(), pa.string()
    doc_rows = [
        (
            *doc,
            None if i % 9 == 0 else "en",
            f"site{i % 4}" if i % 11 else None,
            len(doc[1] or ""),
        )
        for i, doc in enumerate(docs)
    ]
    write(
        "documents",
        doc_rows,
        doc_id=int64,
        text=string,
        lang=string,
        source=string,
        n_chars=int64,
    )
    write("labels", labels, doc_id=int64, quality=pa.int32(), toxic=pa.int32())
    write("benchmark", benchmark_items, item_id=int64, text=string)
    return str(output_dir)
