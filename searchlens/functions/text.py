"""Text clean-up expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for trimming: the Unicode White_Space characters outside the
# separator category (tab to carriage return, next line U+0085), every
# separator (\p{Z}: spaces, no-break and ideographic spaces, line and
# paragraph separators) and the byte order mark U+FEFF. Spark's own trim()
# strips ASCII spaces only.
SPACE_CLASS = r"[\x{0009}-\x{000D}\x{0085}\p{Z}\x{FEFF}]"
# The look-behind lets a run of inner white space be tried once, not from each of its characters.
EDGE_SPACE_PATTERN = rf"^{SPACE_CLASS}+|(?<!{SPACE_CLASS}){SPACE_CLASS}+\z"


def trim_space(col: Column) -> Column:
    """Remove leading and trailing white space, keeping inner text, case and form."""
    return F.regexp_replace(col, EDGE_SPACE_PATTERN, "")
