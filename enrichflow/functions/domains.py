"""Domain predicates and text helpers.

A domain is blank when it is null or made only of characters U+0000 to U+0020
(spaces, tabs, newlines and other control characters). Spark's ``trim`` only strips
spaces, so the test is a regular expression. A no-break space or any other character
above U+0020 makes the domain usable. Usable domains are never trimmed or folded:
they are the exact join key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character above U+0020 (Java regular expression, searched anywhere).
_VISIBLE_CHAR = r"[^\x00-\x20]"


def has_usable_domain(domain: Column) -> Column:
    """True when the domain holds at least one character above U+0020."""
    return F.coalesce(domain.rlike(_VISIBLE_CHAR), F.lit(False))


def is_blank_domain(domain: Column) -> Column:
    """Exact complement of :func:`has_usable_domain`, nulls included."""
    return ~has_usable_domain(domain)


def json_string_content(text: Column) -> Column:
    """``text`` escaped as the inside of a JSON string (quotes, backslashes and
    control characters escaped; ``$`` and ``%`` kept literally)."""
    wrapped = F.to_json(F.struct(text.alias("s")))
    # wrapped is {"s":"<content>"}: drop the 6 leading and 2 trailing characters.
    return F.when(text.isNotNull(),
                  F.substring(wrapped, F.lit(7), F.length(wrapped) - F.lit(8)))
