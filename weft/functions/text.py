"""Column expressions for the two text analyzers.

The TF-IDF analyzer cleans text (lower case, then keep only letters, numbers and white space),
splits on white space and drops six stop words before Porter stemming. The full-text analyzer
takes maximal runs of letters and digits, lower-cased and numbered from 1, drops a 127-word
English stop list while keeping positions, and stems with Snowball English.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for the TF-IDF analyzer: Unicode space separators (which include the
# no-break space) plus tab, line feed, vertical tab, form feed, carriage return and U+0085.
WHITE_SPACE = r"\p{Z}\t\n\x0B\f\r\x{85}"

# The same characters one by one, as trimming takes them.
UNICODE_SPACES = (" \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                  "\u2028\u2029\u202f\u205f\u3000")

# Stop words the TF-IDF indexer drops before stemming.
INDEX_STOP_WORDS = ("the", "and", "is", "in", "to", "a")

# Stop words of the full-text analyzer: the common English stop list, 127 words.
FULLTEXT_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now",
)

# Largest text the full-text analyzer reads from one document or image, in characters.
FULLTEXT_MAX_CHARS = 1_000_000
# Word positions are capped at this value, and a lexeme keeps at most this many positions.
FULLTEXT_MAX_POSITION = 16383
FULLTEXT_MAX_POSITIONS_PER_LEXEME = 255


def lower_per_code_point(col: Column) -> Column:
    """Lower-case one code point at a time: the dotted capital I becomes a plain i and capital
    sigma always becomes the medial sigma, so no character expands or depends on context."""
    return F.lower(F.translate(col, "İΣ", "iσ"))


def clean_text(col: Column) -> Column:
    """Lower case, then delete everything but letters, numbers and white space; null gives ''."""
    lowered = lower_per_code_point(F.coalesce(col, F.lit("")))
    return F.regexp_replace(lowered, F.lit(r"[^\p{L}\p{N}" + WHITE_SPACE + "]"), F.lit(""))


def split_words(clean: Column) -> Column:
    """Array of the non-empty white-space-separated pieces of cleaned text."""
    return F.regexp_extract_all(clean, F.lit(r"[^" + WHITE_SPACE + "]+"), F.lit(0))


def fulltext_tokens(col: Column) -> Column:
    """Array of the lower-cased maximal runs of letters and digits in the first million
    characters of a text; null text gives null."""
    head = F.substring(col, 1, FULLTEXT_MAX_CHARS)
    return F.regexp_extract_all(lower_per_code_point(head), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def has_digit(col: Column) -> Column:
    return col.rlike(r"\p{N}")
