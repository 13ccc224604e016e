"""Brute-force reference implementations of the corpus operators."""

import base64
import re
import string
from collections import Counter
from itertools import combinations

import tiktoken

from pricewright.llm.byte_bpe import SPLIT_PATTERN

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def remove_duplicate_spans(docs, width):
    """Yield each document's words, excluding n-grams that occur in a document with a lower ID."""
    min_doc_ids = {}
    for doc_id, text in docs:
        for ngram in runs(split_words(text), width) if doc_id is not None else []:
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in docs:
        words, removed = split_words(text), set()
        for start, ngram in enumerate(runs(words, width)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed.update(range(start, start + width))
        yield [word for i, word in enumerate(words) if i not in removed]


def build_shingle_sets(docs, width):
    tokenized = [
        split_words((text or "").translate(ASCII_LOWERCASE_MAP)) for _, text in docs
    ]
    return [
        frozenset(runs(words, min(width, len(words))) if words else ())
        for words in tokenized
    ]


def meets_jaccard_threshold(left, right, percent):
    overlap = len(left & right)
    return overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def jaccard_components(docs, width, percent):
    shingle_sets = build_shingle_sets(docs, width)
    components = [{i} for i in range(len(docs))]
    for left, right in combinations(range(len(docs)), 2):
        if meets_jaccard_threshold(shingle_sets[left], shingle_sets[right], percent):
            merged = components[left] | components[right]
            for i in merged:
                components[i] = merged
    for (doc_id, _), shingles, component in zip(docs, shingle_sets, components):
        min_doc_id = min({docs[i][0] for i in component} - {None}, default=None)
        yield doc_id, len(shingles), min_doc_id, len(component)


def find_pii_spans(text):
    def get_digits(value):
        return re.sub(r"\D", "", value)

    def is_valid_card(value):
        luhn_terms = (
            str(int(digit) << i % 2) for i, digit in enumerate(get_digits(value)[::-1])
        )
        return (
            16 <= len(get_digits(value)) <= 19
            and sum(map(int, "".join(luhn_terms))) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def secrets(text):
    key_pattern = "(?ai:password|passwd|secret|token|api_?key)"
    rules = {
        "assign": (key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
        "access": (r"(AKIA[A-Z0-9]+)", 20),
        "hex": (r"([0-9a-f]+)", 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def byte_bpe(ranks_file):
    lines = map(bytes.split, ranks_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoder.encode_ordinary(text or "")


def subsequence_kernel(left_word, right_word):
    def compute_weights(word):
        weights = Counter()
        for indices in combinations(range(len(word) + 2), 3):
            if (n_gaps := indices[2] - indices[0] - 2) <= 2:
                weights["".join(f" {word} "[i] for i in indices)] += 0.7**n_gaps
        return weights

    def dot(left, right):
        return sum(weight * right[subsequence] for subsequence, weight in left.items())

    left = compute_weights(left_word)
    right = compute_weights(right_word)
    return (dot(left, right) / (dot(left, left) * dot(right, right)) ** 0.5) ** 3
