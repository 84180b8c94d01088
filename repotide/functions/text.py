"""Description cleaning and tokenizing as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the cleaner: ASCII letters and the space.
NOT_LETTER_OR_SPACE = "[^a-zA-Z ]"
# The placeholder sent for a missing description.
BLANK = " "


def clean_description(col: Column | str) -> Column:
    """Delete every character that is not an ASCII letter or a space.

    Case and runs of spaces are kept; nothing is trimmed; null stays null.
    """
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col,
                            NOT_LETTER_OR_SPACE, "")


def default_description(col: Column | str) -> Column:
    """Replace a null description with a single space."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(BLANK))


def wire_description(col: Column | str) -> Column:
    """The description as the feed sends it: null becomes one space, else cleaned."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(BLANK)).otherwise(clean_description(c))


def split_tokens(col: Column | str) -> Column:
    """Split at every single space, keeping empty pieces (k spaces give k+1 tokens)."""
    return F.split(F.col(col) if isinstance(col, str) else col, " ", -1)
