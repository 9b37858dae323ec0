"""Normalisation and fuzzy-matching expressions for product names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Stroked letters that Unicode normalisation does not decompose, and their ASCII equivalents.
_STROKED, _UNSTROKED = "øłđħı", "oldhi"
# Patterns for meaningful punctuation, mapped to the words that replace them.
_SYMBOL_REPLACEMENTS = {
    r"&": " and ",
    r'(?<=\d)(?:"|”|′′)': " inch ",
    r"(?<=\d)['’′](?!\p{L})": " foot ",
}
# Matches a word, a number (including internal points, commas and slashes) or a symbol. Anything else is a delimiter.
_TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*+|\p{N}++(?:[./,⁄]\p{N}++)*+|[\p{S}%#]"


def tokenize_name(name: Column) -> Column:
    """Split a name into an array of tokens, normalising case, accents, Unicode form and punctuation."""

    # Spark has no Unicode normalisation. The UDF is nested so it is pickled by value and executors need no import.
    @F.pandas_udf("string")
    def normalize_and_casefold(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKD").str.casefold()

    unaccented = F.regexp_replace(
        normalize_and_casefold(name), r"\p{InCombiningDiacriticalMarks}", ""
    )
    normalized = F.translate(unaccented, _STROKED, _UNSTROKED)
    for pattern, replacement in _SYMBOL_REPLACEMENTS.items():
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return F.regexp_extract_all(normalized, F.lit(_TOKEN_PATTERN), 0)


def spelling_key(tokens: Column) -> Column:
    """Build a whitespace-insensitive match key from tokens. Adjacent numbers stay separated by a space."""
    return F.regexp_replace(F.array_join(tokens, " "), r"(?<!\p{N}) | (?!\p{N})", "")


def figures(tokens_col: str) -> Column:
    """Concatenate the numeric and symbol tokens in order. Names that differ in these are different articles."""
    return F.expr(
        rf"array_join(filter({tokens_col}, word -> word NOT RLIKE r'\A\p{{L}}'), ' ')"
    )


def deletion_variants_sql(text: str) -> str:
    """Return SQL for a string and all its single-character deletions. Strings one edit apart share a variant."""
    return (
        f"transform(sequence(1, length({text}) + 1), at -> overlay({text}, '', at, 1))"
    )


def edit_distance_sql(left: str, right: str) -> str:
    """Return SQL for the Levenshtein distance, minus 1 for anagrams so that a moved letter counts as one edit."""
    is_anagram_sql = f"array_sort(split({left}, '')) = array_sort(split({right}, ''))"
    return (
        f"(levenshtein({left}, {right}) - int({left} != {right} AND {is_anagram_sql}))"
    )
