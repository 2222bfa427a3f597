"""Free-text cleaning as native column expressions, plus the stemming UDF."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from wardline.functions.stem import stem

# A whitespace-separated piece holding '@' with a '.' somewhere after it.
EMAIL_PIECE = r"(?<!\S)\S*@\S*\.\S*(?!\S)"
# Default stop list: common English function words.
STOP_WORDS = ["a", "an", "and", "are", "as", "at", "be", "for", "has", "he", "her", "his", "i",
              "in", "is", "it", "of", "on", "or", "she", "that", "the", "to", "was", "with"]
# Default abbreviation lexicon for bedside text: abbreviation -> expansion.
ABBREVIATIONS = {
    "abd": "abdominal", "bp": "blood pressure", "dx": "diagnosis", "hr": "heart rate",
    "hx": "history", "pt": "patient", "rr": "respiratory rate", "rx": "prescription",
    "sob": "shortness of breath", "tb": "tuberculosis", "uri": "upper respiratory infection",
    "yo": "year old", "yrs": "years", "wk": "week", "wks": "weeks", "hrs": "hours",
}


def normalize_tokens(col) -> Column:
    """Word tokens: emails dropped, digits and non-letters blanked, lower-cased, split.

    Accented letters are letters and are kept; order and repeats are kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.regexp_replace(F.coalesce(c, F.lit("")), EMAIL_PIECE, " ")
    t = F.lower(F.regexp_replace(t, r"[^\p{L}]", " "))
    return F.filter(F.split(F.trim(t), r"\s+"), lambda x: x != "")


def drop_words(tokens, words: list[str] | None = None) -> Column:
    """Tokens without the listed words; order and repeats of the rest are kept."""
    stop = F.array(*[F.lit(w) for w in (words if words is not None else STOP_WORDS)])
    c = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.filter(c, lambda t: ~F.array_contains(stop, t))


def expand_words(tokens, lexicon: dict[str, str] | None = None) -> Column:
    """Replace whole-token abbreviations by their (possibly multi-word) expansion."""
    lex = lexicon if lexicon is not None else ABBREVIATIONS
    m = F.create_map(*[x for k, v in lex.items() for x in (F.lit(k), F.lit(v))])
    c = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.flatten(F.transform(c, lambda t: F.split(F.coalesce(F.try_element_at(m, t), t), " ")))


@pandas_udf(T.ArrayType(T.StringType()))
def stem_tokens(tokens: pd.Series) -> pd.Series:
    """Porter2 stems of every token, memoised per batch over distinct words."""
    memo: dict[str, str] = {}

    def one(arr):
        if arr is None:
            return None
        out = []
        for t in arr:
            s = memo.get(t)
            if s is None:
                s = memo[t] = stem(t)
            out.append(s)
        return out
    return tokens.map(one)
