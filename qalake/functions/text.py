"""Text cleaning and counter parsing, as built-in Spark expressions.

The batch and streaming jobs clean question bodies with slightly different
rules: batch markup removal stops at any line break, stream removal only at LF,
and the stream collapses every Unicode space while batch collapses ASCII ones.
Both rule sets are spelled out as explicit character classes so they do not
depend on a regex dialect's notion of `.` or `\\s`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag in the batch job: '<', then anything but '>' or a line break, then '>'.
TAG_BATCH = "<[^>\\n\\r\\x{85}\\x{2028}\\x{2029}]*>"
# ASCII white space: tab, LF, VT, FF, CR and space.
WS_BATCH = "[\\t-\\r ]+"
# A tag in the streaming job: '<', then anything but '>' or LF, then '>'.
TAG_STREAM = "<[^>\\n]*>"
# Every white-space character of the streaming job (Unicode white space).
WS_STREAM = (
    "[\\t-\\r\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+"
)

# A counter with a size suffix: spaces, sign, decimal number, exponent, spaces, k/m/b.
SUFFIXED = "^[ ]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ ]*[kmb]\\z"
# A plain counter: spaces, sign, ASCII digits, spaces.
PLAIN = "^[ ]*[+-]?[0-9]+[ ]*\\z"
# Multipliers of the size suffixes.
SUFFIX_SCALE = {"k": 1e3, "m": 1e6, "b": 1e9}


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def strip_tags(c, pattern: str = TAG_BATCH) -> Column:
    """Delete each shortest '<...>' span that the pattern allows; adds no space."""
    return F.regexp_replace(_col(c), pattern, "")


def collapse_ascii_whitespace(c) -> Column:
    """Replace each run of ASCII white space by one space."""
    return F.regexp_replace(_col(c), WS_BATCH, " ")


def strip_html_batch(c) -> Column:
    """Body HTML to text the way the batch job does it.

    Markup on one line is removed, ASCII white-space runs become one space, and
    spaces at both ends are trimmed.  Entities stay encoded; null stays null.
    """
    return F.trim(collapse_ascii_whitespace(strip_tags(c, TAG_BATCH)))


def strip_html_stream(c) -> Column:
    """Body HTML to text the way the streaming job does it (Unicode white space)."""
    return F.trim(F.regexp_replace(strip_tags(c, TAG_STREAM), WS_STREAM, " "))


html_to_text = strip_html_stream


def parse_count(c) -> Column:
    """Display counter ('1.2k', '3m', '-4') to bigint.

    A suffixed number is scaled in double arithmetic and truncated toward zero,
    so '32.3k' gives 32299.  Plain integers are read as they are.  Values beyond
    bigint give null, null gives null, and any other text gives 0.
    """
    s = _col(c)
    number = (F.trim(F.substring(s, F.lit(1), F.length(s) - 1))).try_cast("double")
    suffix = F.substring(s, -1, 1)
    scale = (
        F.when(suffix == "k", F.lit(SUFFIX_SCALE["k"]))
        .when(suffix == "m", F.lit(SUFFIX_SCALE["m"]))
        .otherwise(F.lit(SUFFIX_SCALE["b"]))
    )
    return (
        F.when(s.isNull(), F.lit(None).cast("bigint"))
        .when(s.rlike(SUFFIXED), F.when(F.abs(number * scale) < 2.0**63, (number * scale).try_cast("bigint")))
        .when(s.rlike(PLAIN), (F.trim(s)).try_cast("bigint"))
        .otherwise(F.lit(0).cast("bigint"))
    )


def solved_flag(c) -> Column:
    """'true' → true, 'false' → false, anything else → null."""
    s = _col(c)
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False)).otherwise(F.lit(None).cast("boolean"))
