"""JSON text of any depth: where objects end, and which text belongs to the outermost object.

Text is cut after every bracket outside strings.  Counting +1 for an opening
and -1 for a closing bracket, the running sum of a part is the depth after
it.  Running sums take log2(n) passes over the array, each adding the sums
so far at twice the distance, so even a file written on one line takes
n log n steps.  All of it is built-in array functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string, closed or running to the text's end.
STRING = r'"(?:[^"\\]++|\\.)*+"?+'
# An object without others inside, or with one level of them.
_FLAT = r'(?:[^{}"]++|' + STRING + r")*+"
SHALLOW_OBJECT = r"\{(?:[^{}" + '"]++|' + STRING + r"|\{" + _FLAT + r"\})*+\}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running_sums(steps: Column) -> Column:
    """For each place of an array of numbers the sum up to it."""

    def add_earlier(sums: Column, power: Column) -> Column:
        gap = F.pow(F.lit(2), power).cast("int")
        earlier = F.concat(F.array_repeat(F.lit(0), gap), F.slice(sums, 1, F.greatest(F.size(sums) - gap, F.lit(0))))
        return F.zip_with(sums, earlier, lambda a, b: a + b)

    passes = F.ceil(F.log2(F.greatest(F.size(steps), F.lit(2)))).cast("int")
    return F.aggregate(F.sequence(F.lit(0), passes - 1), steps, add_earlier)


def _with_parts(text: Column, brackets: str, body: Callable[[Column, Column, Column], Column]) -> Column:
    """``body(parts, steps, depths)`` of the text cut after each of ``brackets`` (pairs, such as "{}") outside strings.

    A step is 1, -1 or, for what follows the last bracket, 0; a depth holds after its part.
    """
    inside = "".join("\\" + b for b in brackets)
    pattern = F.lit(rf'(?s)(?:[^"{inside}]++|{STRING})*+(?:([{inside}])|\z)')
    steps = F.transform(
        F.regexp_extract_all(text, pattern, 1),
        lambda b: F.when(b == "", 0).when(b.isin(*brackets[::2]), 1).otherwise(-1),
    )
    cut = F.struct(F.regexp_extract_all(text, pattern, 0).alias("parts"), steps.alias("steps"))
    return let(cut, lambda c: let(running_sums(c["steps"]), lambda depths: body(c["parts"], c["steps"], depths)))


def objects_by_depth(text: Column) -> Column:
    """Array of the objects written back to back in ``text``, then, as one element, what is no object."""

    def split(parts: Column, steps: Column, depths: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(parts) - 1)
        opens_late = lambda i: (depths[i] - steps[i] == 0) & ~parts[i].rlike(r"^\s*\{$")
        fault = F.coalesce(F.array_min(F.filter(places, opens_late)), F.size(parts))
        return let(fault, lambda end: let(
            F.filter(places, lambda i: (depths[i] == 0) & (steps[i] == -1) & (i < end)),
            lambda ends: pieces(parts, ends),
        ))

    def pieces(parts: Column, ends: Column) -> Column:
        joined = lambda first, count: F.ltrim(F.array_join(F.slice(parts, first + 1, count), ""), F.lit(" \t\r\n"))
        start = lambda j: F.when(j == 0, 0).otherwise(F.get(ends, j - 1) + 1)
        objects = F.transform(ends, lambda e, j: joined(start(j), e - start(j) + 1))
        rest = joined(start(F.size(ends)), F.size(parts))
        return F.concat(objects, F.filter(F.array(rest), lambda r: r.rlike(r"\S")))

    return _with_parts(text, "{}", split)


def split_objects(line: Column) -> Column:
    """Array of the JSON objects written back to back in ``line``; text that is no object is the last element.

    Objects with at most one level inside are cut by one regular expression.
    What it leaves over is cut by depth, so any depth gives the same result.
    """
    quick = F.regexp_extract_all(line, F.lit(rf"(?s)({SHALLOW_OBJECT}|\S.*)"), 1)

    def finish(found: Column) -> Column:
        last = F.element_at(found, -1)
        done = (F.size(found) == 0) | ~last.startswith("{") | last.rlike(rf"(?s)^{SHALLOW_OBJECT}$")
        return F.when(done, found).otherwise(F.concat(F.slice(found, 1, F.size(found) - 1), objects_by_depth(last)))

    return let(quick, finish)


def is_one_object(text: Column) -> Column:
    """Whether the brackets of ``text`` form exactly one object, with nothing but blanks around it."""
    trimmed = F.trim(text)
    deep = let(objects_by_depth(trimmed), lambda found: (F.size(found) == 1) & _closed(found[0]))
    return F.when(trimmed.rlike(rf"(?s)^{SHALLOW_OBJECT}$"), True).when(~trimmed.startswith("{"), False).otherwise(deep)


def _closed(text: Column) -> Column:
    return _with_parts(text, "{}", lambda parts, steps, depths: F.element_at(depths, -1) == 0)


def outermost_text(record: Column) -> Column:
    """A valid object with all that lies inside its nested objects and arrays taken out, as ``{"a": {}, "b": 1}``."""

    def keep(parts: Column, steps: Column, depths: Column) -> Column:
        outer = lambda part, i: (
            F.when((depths[i] == 1) & (steps[i] == -1), F.right(part, F.lit(1)))  # back from a nested value
            .when(depths[i] - F.greatest(steps[i], F.lit(0)) <= 1, part)
            .otherwise("")
        )
        return F.array_join(F.transform(parts, outer), "")

    return F.when(record.rlike(r"[{\[][^{]*[{\[]"), _with_parts(record, "{}[]", keep)).otherwise(record)


def replace_outermost(record: Column, pattern: str, replacement: Column) -> Column:
    """``regexp_replace`` in a valid object's outermost text only; nested values stay as they are."""

    def change(parts: Column, steps: Column, depths: Column) -> Column:
        changed = lambda part, i: F.when(
            depths[i] - steps[i] == 1, F.regexp_replace(part, F.lit(pattern), replacement)
        ).otherwise(part)
        return F.array_join(F.transform(parts, changed), "")

    return _with_parts(record, "{}[]", change)
