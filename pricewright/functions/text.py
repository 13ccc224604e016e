"""Text normalisation and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.columns import ColumnOrName

# Unicode whitespace, plus the four ASCII separator characters found in exported text.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
# Any whitespace run except a single space, which is the common case and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = (
    f"{_WHITESPACE_PATTERN}(?:{_WHITESPACE_PATTERN}+|(?<! ))"
)
_NON_ASCII_PATTERN = r"[^\x00-\x7f]+"
# A term is a run of two or more ASCII letters, digits or underscores.
_TERM_PATTERN = r"\w\w+"
# Spark SQL has no Unicode normalisation, but ships the ICU library for its collations.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase, trim and collapse whitespace, preserving accents and punctuation."""
    return F.trim(F.regexp_replace(F.lower(text), _IRREGULAR_WHITESPACE_PATTERN, " "))


def fold_ascii(text: ColumnOrName) -> Column:
    """Lowercase, apply NFKD and drop remaining non-ASCII characters, such as the oe ligature."""
    compatibility = F.lit(True)
    decomposed = F.reflect(
        F.lit(_ICU_NORMALIZER), F.lit("decompose"), F.lower(text), compatibility
    )
    return F.when(
        F.isnotnull(text), F.regexp_replace(decomposed, _NON_ASCII_PATTERN, "")
    )


def tokenize(folded_text: ColumnOrName) -> Column:
    """Split ASCII-folded text into terms, keeping order and duplicates. Null gives an empty array."""
    return F.regexp_extract_all(
        F.coalesce(folded_text, F.lit("")), F.lit(_TERM_PATTERN), 0
    )


def words(text: ColumnOrName) -> Column:
    """Tokenize raw text, ignoring case and accents."""
    return tokenize(fold_ascii(text))
