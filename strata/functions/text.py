"""Text predicates shared by the quality rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern a customer e-mail address must match as a whole (case-sensitive, no trimming).
EMAIL_PATTERN = r"^([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})$"


def matches_whole(col: str | Column, pattern: str) -> Column:
    """True when the whole value matches ``pattern``; NULL when the value is NULL.

    Java's ``$`` also matches before a final line break, so the pattern is
    followed by ``\\z`` (the very end of the input) to make the match whole.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(f"(?:{pattern})\\z")


def is_json_value(value: str | Column) -> Column:
    """True when the bytes are valid UTF-8 and exactly one standard JSON value; NULL when there are none.

    An object that names a member twice is no valid value.  Spark's parser stops
    after the first value, so the text is parsed as the only element of a list
    and as the only member of an object: whatever follows the value would have
    to fit both, and nothing does.  The parser's limits apply: 1,000 levels,
    numbers of 1,000 digits and names of 50,000 characters.
    """
    c = F.col(value) if isinstance(value, str) else value
    text = c.cast("string")
    alone = [F.try_parse_json(F.concat(F.lit(before), text, F.lit(after))).isNotNull()
             for before, after in (("[", "]"), ('{"value":', "}"))]
    return F.when(c.isNotNull(), F.is_valid_utf8(text) & alone[0] & alone[1])
