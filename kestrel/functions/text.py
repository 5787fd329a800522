"""String and token expressions for posts, captions and documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# A sentence is a run of non-terminators followed by its terminators.
SENTENCE_PATTERN = r"[^.!?]+[.!?]*"
# Characters removed or replaced when names and captions are cleaned.
NON_LETTER_PATTERN = r"[^a-zA-Z]"


def space_pieces(text: Column) -> Column:
    """Split on the single space character; empty pieces are kept."""
    return F.split(text, " ", -1)


def hashtags(text: Column) -> Column:
    """Pieces of ``text`` that start with ``#``, as written, in order."""
    return F.filter(space_pieces(text), lambda p: p.startswith("#"))


def tokens(text: Column) -> Column:
    """Maximal runs of letters and digits, in text order, as written."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def sentences(text: Column) -> Column:
    """Trimmed sentences of a text; those empty after trimming are dropped."""
    raw = F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 0)
    return F.filter(F.transform(raw, lambda s: trim_ws(s)), lambda s: F.length(s) > 0)


def trim_ws(s: Column) -> Column:
    """Strip leading and trailing white space (not only the space character)."""
    return F.regexp_replace(s, r"^\s+|\s+$", "")


def letters_only(text: Column, fill: str = "") -> Column:
    """Replace each character outside a-z and A-Z by ``fill``, then lower-case."""
    return F.lower(F.regexp_replace(text, NON_LETTER_PATTERN, fill))


def initial_bucket(clean: Column) -> Column:
    """Alphabet position (1..26) of the first letter of a cleaned name."""
    return (F.ascii(F.nullif(clean, F.lit(""))) - 96).cast("int")


def is_all_letters(s: Column) -> Column:
    return s.rlike(r"^\p{L}+$")


def render_itemset(items: Column) -> Column:
    """Render an array of strings as ``[a,b]``."""
    return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))


def path_label(path: Column) -> Column:
    """Parent folder of a path."""
    return F.element_at(F.split(path, "/"), -2)


def path_id(path: Column) -> Column:
    """Last segment of a path."""
    return F.element_at(F.split(path, "/"), -1)
