"""Join texts that differ in few characters, without comparing every pair.

Two texts are similar if their edit distance is at most a fifth of the characters of the
first.  The second text, of ``m`` characters, is cut into ``m div 4 + 1`` segments, which is
more than the edits allowed, so at least one segment stands unchanged in the first text.
The places where it can stand are few, and an ordinary equi-join finds those pairs.  Their
number grows with the cube of the length, so the segments of long texts match in any place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Segment i of a text of m characters: where it begins and how long it is.
BEGIN = "(i * m div (m div 4 + 1))"
LENGTH = f"((i + 1) * m div (m div 4 + 1) - {BEGIN})"


# Longest second text whose segments are matched by place.  Segments of longer ones have 3 or 4 characters.
PLACED = 40


def _segments(text: str) -> Column:
    """The segments of a text, each with the text's length and its own number, or -1 for both in long texts."""
    return F.expr(f"""flatten(transform(array(char_length({text})), m -> if(m <= {PLACED},
        transform(sequence(0, m div 4), i -> struct(int(m) as m, int(i) as i, substring({text}, int({BEGIN}) + 1, int({LENGTH})) as part)),
        flatten(transform(array(split({text}, '')), letters -> array_distinct(transform(sequence(0, m div 4), i ->
            struct(-1 as m, -1 as i, array_join(slice(letters, int({BEGIN}) + 1, int({LENGTH})), '') as part))))))))""")


def _places(text: str, edits: str) -> Column:
    """The parts of a text that equal a segment of some similar text, if there is one.

    The edits before an unchanged segment bound how far it has moved from its place,
    counted from the left; those after it bound the same from the right.
    """
    n = f"char_length({text})"
    first = f"greatest(0, {BEGIN} - i, {BEGIN} + {n} - m - (m div 4 - i))"
    last = f"least({n} - {LENGTH}, {BEGIN} + i, {BEGIN} + {n} - m + (m div 4 - i))"
    placed = f"""flatten(transform(sequence({n} - {edits}, least({n} + {edits}, {PLACED})), m -> flatten(transform(sequence(0, m div 4), i ->
        transform(if({first} <= {last}, sequence({first}, {last}), array()), p ->
            struct(int(m) as m, int(i) as i, substring({text}, int(p) + 1, int({LENGTH})) as part))))))"""
    anywhere = f"""flatten(transform(array(split({text}, '')), letters -> flatten(transform(array(3, 4), size ->
        transform(sequence(1, {n} - size + 1), p -> struct(-1 as m, -1 as i, array_join(slice(letters, p, size), '') as part))))))"""
    return F.expr(f"""concat(if({n} - {edits} <= {PLACED}, {placed}, array()),
                             if({n} + {edits} > {PLACED}, {anywhere}, array()))""")


def join_similar(left: DataFrame, right: DataFrame, left_text: str, right_text: str, distance: str,
                 on: list[str] | None = None) -> DataFrame:
    """Rows of both sides whose texts are similar in lower case, with their edit ``distance``.

    ``on`` names columns that must be equal too.  Other column names must differ between
    the sides.  Null texts are similar to none.  Equal rows give equal pairs once.
    """
    on = on or []
    asked = (left.where(F.col(left_text).isNotNull())
             .withColumns({"_asked": F.lower(left_text), "_edits": F.expr(f"char_length(`{left_text}`) div 5").cast("int")})
             .withColumn("_at", F.explode(F.array_distinct(_places("_asked", "_edits")))))
    known = (right.where(F.col(right_text).isNotNull()).withColumn("_known", F.lower(right_text))
             .withColumn("_at", F.explode(_segments("_known"))))
    return (asked.join(known, [*on, "_at"])
            .where("abs(char_length(_asked) - char_length(_known)) <= _edits")
            .withColumn(distance, F.expr("levenshtein(_asked, _known, _edits)")).where(F.col(distance) >= 0)
            .drop("_at", "_asked", "_known", "_edits").distinct())
