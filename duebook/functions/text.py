"""Unicode-aware string expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's `trim` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def capitalize(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest, including subsequent words."""
    # Uppercasing can expand one character into several (U+00DF becomes SS). Only the first stays
    # uppercase, so the function is idempotent.
    head = F.upper(F.substring(text, 1, 1))
    rest = F.concat(F.substr(head, F.lit(2)), F.substr(text, F.lit(2)))
    return F.concat(F.substring(head, 1, 1), F.lower(rest))


def normalize_name(text: Column | str) -> Column:
    """Normalize a name for comparison: trim, collapse whitespace to single spaces and lowercase."""
    return F.lower(F.regexp_replace(strip(text), r"\p{IsWhite_Space}+", " "))
