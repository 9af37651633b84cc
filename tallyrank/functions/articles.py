"""Column expressions for article dump records and their links.

A dump line is ``id<TAB>title<TAB>meta<TAB>xml[<TAB>ignored...]`` with no
quoting. Splitting follows the usual string-split rule that trailing empty
fields are discarded. Fields are trimmed of the control range U+0000..U+0020
at both ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a field: U+0000 through U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# A link: the literal <target>, the shortest non-empty run of characters
# other than line terminators, the literal </target>.
LINK = r"<target>.+?</target>"
OPEN_TAG = "<target>"
CLOSE_TAG = "</target>"

# An optionally signed decimal integer.
DECIMAL_ID = r"^[+-]?[0-9]+$"


def trim_control(field: Column) -> Column:
    """Trim characters U+0000..U+0020 from both ends."""
    return F.trim(field, F.lit(CONTROL_AND_SPACE))


def dump_fields(line: Column) -> Column:
    """array<string> of tab-separated fields, trailing empty fields dropped."""
    return F.split(F.rtrim(line, F.lit("\t")), "\t", -1)


def parsed_id(first_field: Column) -> Column:
    """bigint id of a trimmed first field, or null when it is not one."""
    return F.when(
        first_field.rlike(DECIMAL_ID), first_field.try_cast("bigint")
    )


def link_targets(xml: Column) -> Column:
    """array<string> of link targets in document order; null xml gives []."""
    matches = F.regexp_extract_all(xml, F.lit(LINK), 0)
    return F.coalesce(
        F.transform(
            matches,
            lambda m: F.replace(
                F.replace(m, F.lit(OPEN_TAG), F.lit("")), F.lit(CLOSE_TAG), F.lit("")
            ),
        ),
        F.array().cast("array<string>"),
    )
