"""String similarity scores based on edit distance, from 0 (no match) to 100 (identical)."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of word-level and substring matches relative to a full match. Substring matches get a lower
# weight when the text is much longer than the name, because chance matches become common.
WORD_WEIGHT = 0.95
PARTIAL_WEIGHT = 0.9
WEAK_PARTIAL_WEIGHT = 0.6
WEAK_PARTIAL_LENGTH_RATIO = 4


def fold_ascii_case(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def plain_words(text: Column) -> Column:
    """Normalise text to lowercase alphanumeric words separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))


def similarity(left: Column, right: Column) -> Column:
    """Compute 100 * (1 - edit distance / max length). Two empty strings score 100."""
    max_length = F.greatest(F.length(left), F.length(right), F.lit(1))
    return 100 * (1 - F.levenshtein(left, right) / max_length)


def partial_similarity(text: Column, name: Column) -> Column:
    """Return the best similarity of `name` to any equal-length substring of `text`, or null if `text` is shorter."""
    substrings = F.regexp_extract_all(
        text, F.format_string("(?s)(?=(.{%d}))", F.length(name))
    )
    return F.array_max(
        F.transform(substrings, lambda substring: similarity(substring, name))
    )


def word_similarity(text: Column, name: Column) -> Column:
    """Return the mean similarity of each word in `name` to its best match in `text`.

    Word order and extra words in `text` do not affect the score.
    """
    name_words = F.split(name, " ")
    text_words = F.split(text, " ")

    def add_best_score(acc: Column, word: Column) -> Column:
        return acc + F.array_max(
            F.transform(text_words, lambda candidate: similarity(candidate, word))
        )

    return F.aggregate(name_words, F.lit(0.0), add_best_score) / F.size(name_words)


def blended_similarity(text: Column, name: Column) -> Column:
    """Return the highest of the full, word-level and partial similarities, down-weighting the last two.

    Expects inputs normalised with `plain_words`. Matching is asymmetric: all of `name` is searched for in `text`, so
    a fragment scores only for the fraction of the name it covers. An empty text or name scores 0.
    """
    is_long_text = F.length(text) > WEAK_PARTIAL_LENGTH_RATIO * F.length(name)
    partial_weight = F.when(is_long_text, WEAK_PARTIAL_WEIGHT).otherwise(PARTIAL_WEIGHT)
    best_score = F.greatest(
        similarity(text, name),
        WORD_WEIGHT * word_similarity(text, name),
        partial_weight * partial_similarity(text, name),
    )
    return F.when((text == "") | (name == ""), 0.0).otherwise(best_score)
