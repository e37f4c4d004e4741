"""Places of pattern matches in text, by DataFrame functions alone.

Spark extracts matches but not where they are.  Marking each match and splitting at
the marks gives the pieces between, whose lengths add up to the places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARK, OTHER_MARK = "\x01", "\x02"
#: Characters kept on either side of a match.
CONTEXT = 80
SPAN = "struct<start:int,end:int,value:string,before:string,after:string>"


def matches(text: Column, pattern: str, needs: str = "") -> Column:
    """The matches of a Java ``pattern``, leftmost and non-overlapping, as an array of ``SPAN``.

    Places count code points, ``end`` is exclusive.  ``needs`` is a string that every match
    holds; texts without it aren't searched.  The pattern must not match control characters.
    """
    marked = F.regexp_replace(F.translate(text, MARK, OTHER_MARK), F.lit(pattern), F.lit(f"{MARK}$0{MARK}"))
    pieces = F.split(marked, MARK)

    # The state carries the pieces: a lambda would compute them again for each element.
    def step(state: Column, i: Column) -> Column:
        value = F.get(state["pieces"], i)
        end = state["at"] + F.length(value)
        span = F.struct(
            state["at"].alias("start"),
            end.alias("end"),
            value.alias("value"),
            F.right(F.get(state["pieces"], i - 1), F.lit(CONTEXT)).alias("before"),
            F.left(F.get(state["pieces"], i + 1), F.lit(CONTEXT)).alias("after"),
        )
        found = F.when(i % 2 == 1, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"), state["pieces"].alias("pieces"))

    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"), pieces.alias("pieces"))
    found = F.aggregate(F.sequence(F.lit(0), F.size(pieces) - 1), start, step, lambda state: state["found"])
    return F.when(F.contains(text, F.lit(needs)), found).otherwise(none) if needs else found


def labelled(spans: Column, kind: str) -> Column:
    """``kind:start:end`` of each span."""
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")
