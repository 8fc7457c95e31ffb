"""Text repair of extracted page text, as JVM-side regular-expression columns.

Text pulled out of a PDF splits words (``Sis tem``), glues them
(``BasisData``) and carries odd whitespace.  Four passes repair each page,
in order, and the pages are then joined into one document text.  The rules
are lossy on purpose; they reproduce the established cleaning so that
parsed records stay comparable with earlier loads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace: every Unicode whitespace character, plus the information
# separators U+001C to U+001F, which Java's \s leaves out.
WS = r"[\s\x{1C}-\x{1F}]"

# Indonesian conjunctions and prepositions that are split off a preceding
# letter, in the order the passes run.
CONJUNCTIONS: tuple[str, ...] = ("dan", "atau", "serta", "untuk", "ke", "dari", "pada")


def join_split_words(page: Column) -> Column:
    """Delete one whitespace character between an ASCII letter and a lowercase one."""
    return F.regexp_replace(page, r"(?U)([a-zA-Z])" + WS + r"([a-z])", "$1$2")


def split_conjunctions(page: Column, words: tuple[str, ...] = CONJUNCTIONS) -> Column:
    """Put a space back before each word glued to a preceding letter, one pass per word."""
    out = page
    for word in words:
        out = F.regexp_replace(out, r"(?iU)([a-z])(" + word + r"\b)", "$1 $2")
    return out


def split_camel_case(page: Column) -> Column:
    """Insert a space between a lowercase and an uppercase ASCII letter."""
    return F.regexp_replace(page, r"([a-z])([A-Z])", "$1 $2")


def squeeze_whitespace(text: Column) -> Column:
    """Collapse whitespace runs, newlines included, to one space and trim the ends."""
    return F.trim(F.regexp_replace(text, r"(?U)" + WS + "+", " "))


def repair_page(page: Column) -> Column:
    return squeeze_whitespace(split_camel_case(split_conjunctions(join_split_words(page))))


def assemble_document(pages: Column) -> Column:
    """Repair every page and join them, each page ending with a newline."""
    return F.array_join(F.transform(pages, lambda p: F.concat(repair_page(p), F.lit("\n"))), "")
