"""Label normalisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# through hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space, ideographic space.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

MISSING_LABEL = "NAN"


def strip_unicode_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (`trim` alone removes only spaces)."""
    return F.trim(c, F.lit(UNICODE_WHITE_SPACE))


def normalize_label(c: Column) -> Column:
    """Trim Unicode white space and upper-case; null, empty or blank text becomes 'NAN'."""
    # Held in an array, the cleaned text is worked out once, though it is compared and returned.
    filled = F.array_remove(F.array(F.upper(strip_unicode_space(c))), "")
    return F.coalesce(F.get(filled, F.lit(0)), F.lit(MISSING_LABEL))
