"""Tokenizers, stop words and text cleaning as Spark column expressions.

Two tokenizers are used by the pipelines:

* ``space`` splits on the single space U+0020 only (tabs and newlines do not split and are then
  deleted as non-letters, so ``works\\nwell`` becomes ``workswell``);
* ``whitespace`` splits on runs of any of 29 whitespace characters (the set of Python's
  ``str.split()``).

After splitting, every character that is not an ASCII letter is deleted from each token, the token
is lower-cased, and empty tokens and stop words are dropped; order and repeats are kept.

Deleting non-letters inside each token and then splitting is the same as deleting every
character that is neither a letter nor a separator from the whole text first and splitting
afterwards, so the expressions below clean the whole string with one regex and one split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words removed before counting or rewriting text: 172 words, apostrophes removed
# from contractions (so "well", "ill", "shell", "shed", "hell", "wed" and "id" are stop words too).
STOP_WORDS = (
    "a", "about", "above", "after", "again", "against", "all", "am", "an", "and", "any", "are",
    "arent", "as", "at", "be", "because", "been", "before", "being", "below", "between", "both",
    "but", "by", "cant", "cannot", "could", "couldnt", "did", "didnt", "do", "does", "doesnt",
    "doing", "dont", "down", "during", "each", "few", "for", "from", "further", "had", "hadnt",
    "has", "hasnt", "have", "havent", "having", "he", "hed", "hell", "hes", "her", "here", "heres",
    "hers", "herself", "him", "himself", "his", "how", "hows", "i", "id", "ill", "im", "ive", "if",
    "in", "into", "is", "isnt", "it", "its", "itself", "lets", "me", "more", "most", "mustnt",
    "my", "myself", "no", "nor", "not", "of", "off", "on", "once", "only", "or", "other", "ought",
    "our", "ours", "ourselves", "out", "over", "own", "same", "shant", "she", "shed", "shell",
    "shes", "should", "shouldnt", "so", "some", "such", "than", "that", "thats", "the", "their",
    "theirs", "them", "themselves", "then", "there", "theres", "these", "they", "theyd", "theyll",
    "theyre", "theyve", "this", "those", "through", "to", "too", "under", "until", "up", "very",
    "was", "wasnt", "we", "wed", "well", "were", "weve", "werent", "what", "whats", "when",
    "whens", "where", "wheres", "which", "while", "who", "whos", "whom", "why", "whys", "with",
    "wont", "would", "wouldnt", "you", "youd", "youll", "youre", "youve", "your", "yours",
    "yourself", "yourselves",
)

# Whitespace characters that separate words in text objects (the set Python's str.split() uses):
# U+0009-000D, U+001C-001F, U+0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.
WHITESPACE_CHARS = (
    "\\t-\\r\\u001c-\\u001f \\u0085\\u00a0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000"
)
WHITESPACE_RUN = f"[{WHITESPACE_CHARS}]+"

TOKENIZERS = {
    # separator class (Java regex, without brackets) and split pattern
    "space": (" ", " "),
    "whitespace": (WHITESPACE_CHARS, WHITESPACE_RUN),
}


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text, on: str = "space") -> Column:
    """Raw tokens of a text, split on ``on`` ('space' or 'whitespace'); null text gives null."""
    _, pattern = TOKENIZERS[on]
    return F.split(_as_col(text), pattern, -1)


def letters_only_lower(text, on: str = "space") -> Column:
    """Delete every character that is neither an ASCII letter nor a separator, then lower-case."""
    keep, _ = TOKENIZERS[on]
    return F.lower(F.regexp_replace(_as_col(text), f"[^a-zA-Z{keep}]", ""))


def normalized_tokens(text, on: str = "space") -> Column:
    """Tokens with non-letters deleted and lower-cased; may contain empty strings and stop words."""
    _, pattern = TOKENIZERS[on]
    return F.split(letters_only_lower(text, on), pattern, -1)


def is_word(token) -> Column:
    """True for a non-empty token that is not a stop word."""
    token = _as_col(token)
    return (token != "") & ~token.isin(*STOP_WORDS)


def drop_stop_words(tokens) -> Column:
    """The array without empty tokens and stop words, order and repeats kept."""
    return F.filter(_as_col(tokens), is_word)


def clean_words(text, on: str = "space") -> Column:
    """Array of the text's words in order, repeats kept; empty array for null text."""
    return drop_stop_words(F.coalesce(normalized_tokens(text, on), F.array().cast("array<string>")))


def join_words(words) -> Column:
    """Each word followed by one space, concatenated; '' for no words."""
    # the words stand in here once, since Spark would compute them anew at every mention
    return F.coalesce(F.array_join(F.array_append(_as_col(words), F.lit("")), " "), F.lit(""))


def clean_text(text, on: str = "whitespace") -> Column:
    """Rewrite a text as its lower-case, letters-only, non-stop words, each followed by a space."""
    return join_words(clean_words(text, on))


def stop_words_sql_list() -> str:
    """The stop words as a SQL list literal, for SQL versions of the text pipelines."""
    return "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"


# DuckDB spellings of the two tokenizers (RE2 syntax), used by the SQL versions of the queries.
DUCKDB_WHITESPACE_CHARS = (
    "\\t-\\r\\x{1c}-\\x{1f} \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
)


def duckdb_words(text_sql: str, on: str = "space") -> str:
    """DuckDB expression for the cleaned word list of a text column."""
    keep = " " if on == "space" else DUCKDB_WHITESPACE_CHARS
    split = "' '" if on == "space" else f"'[{DUCKDB_WHITESPACE_CHARS}]+'"
    stripped = f"lower(regexp_replace({text_sql}, '[^a-zA-Z{keep}]', '', 'g'))"
    return (f"list_filter(coalesce(regexp_split_to_array({stripped}, {split}), []::VARCHAR[]), "
            f"lambda x: x <> '' AND NOT list_contains({stop_words_sql_list()}, x))")
