"""Places of pattern matches in texts, as column expressions.

Everything here is built from SQL functions and stays in the JVM. Patterns use
possessive repeats, so that very long runs of one kind of character cost
linear time and no deep recursion. Arrays and texts are put together in blocks:
adding matches one by one would copy all earlier ones for each."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:bigint,end:bigint,hit:string>>"
BLOCK = 64
_whole = lambda number: F.lit(number).cast("bigint")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each item of an array, the whole number that starts at 0 and that
    ``step(so_far, item)`` carries on with every item before."""
    none = F.array().cast("array<bigint>")

    def listed(block: Column, start: Column) -> Column:
        first = F.struct(start.alias("now"), none.alias("before"))
        add = lambda s, item: F.struct(step(s["now"], item).alias("now"), F.concat(s["before"], F.array(s["now"])).alias("before"))
        return F.aggregate(block, first, add, lambda s: s["before"])

    def in_blocks(blocks: Column) -> Column:
        first = F.struct(_whole(0).alias("now"), none.alias("before"))
        add = lambda s, block: F.struct(F.aggregate(block, s["now"], step).alias("now"), F.concat(s["before"], F.array(s["now"])).alias("before"))
        return F.flatten(F.zip_with(blocks, F.aggregate(blocks, first, add, lambda s: s["before"]), listed))

    cut = lambda all_items: F.transform(F.sequence(F.lit(1), F.size(all_items), F.lit(BLOCK)), lambda at: F.slice(all_items, at, F.lit(BLOCK)))
    several = lambda all_items: F.when(F.size(all_items) > BLOCK, once(cut(all_items), in_blocks)).otherwise(listed(all_items, _whole(0)))
    return once(items, several)


def find_spans(text: Column, kind: str, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` (which never
    matches an empty text) as structs of kind, start, end (code points, end
    exclusive) and hit. Matches for which ``keep`` is not true are dropped."""

    def span(at: Column, piece: Column) -> Column:
        start = at + piece["gap"]
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(piece["hit"])).alias("end"), piece["hit"].alias("hit"))

    def placed(hits: Column) -> Column:
        gaps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)), F.length)
        starts = lambda pieces: running(pieces, lambda at, piece: at + piece["gap"] + F.length(piece["hit"]))
        spans = once(F.arrays_zip(hits.alias("hit"), gaps.alias("gap")), lambda pieces: F.zip_with(starts(pieces), pieces, span))
        return F.when(F.size(hits) > 0, spans).otherwise(F.array().cast(SPAN))

    spans = once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    return spans if keep is None else F.filter(spans, lambda s: F.coalesce(keep(s["hit"]), F.lit(False)))


def in_order(spans: Column, kinds: list[str], start_first: bool) -> Column:
    """Spans sorted by start then kind as listed, or by kind then start."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).cast("bigint")
    keyed = lambda s: F.struct(*((s["start"], rank(s)) if start_first else (rank(s), s["start"])), s["end"], s.alias("span"))
    return F.transform(F.array_sort(F.transform(spans, keyed)), lambda x: x["span"])


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def _replace_spans(text: Column, spans: Column, by: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``by(so_far, span)`` for every stretch of a span that
    starts or goes on beyond ``so_far``, the end of all spans before it."""

    def between(pieces: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK)
        near = F.array_join(F.slice(pieces, (first + 1).cast("int"), (F.floor(end / BLOCK) - first + 1).cast("int")), "")
        return F.when(end > start, F.substring(near, (start - first * BLOCK + 1).cast("int"), (end - start).cast("int"))).otherwise("")

    def replaced(pieces: Column, spans: Column) -> Column:
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
        end = F.length(text).cast("bigint")
        closed = F.concat(ordered, F.array(F.struct(end.alias("start"), end.alias("end"))))
        part = lambda at, s: F.concat(between(pieces, at, s["start"]), F.when(s["start"] < s["end"], by(at, s)).otherwise(""))
        return F.array_join(once(closed, lambda all_spans: F.zip_with(running(all_spans, lambda at, s: F.greatest(at, s["end"])), all_spans, part)), "")

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return once(spans, lambda found: F.when(F.size(found) > 0, once(pieces, lambda cut: replaced(cut, found))).otherwise(text))


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with every stretch that spans cover replaced by ``mask``;
    overlapping spans are replaced together."""
    return _replace_spans(text, spans, lambda at, s: F.when(s["start"] >= at, F.lit(mask)).otherwise(""))


def blank_spans(text: Column, spans: Column) -> Column:
    """``text`` with a space for every character that spans cover, so that all
    others keep their places."""
    return _replace_spans(text, spans, lambda at, s: F.repeat(F.lit(" "), F.greatest(s["end"] - F.greatest(at, s["start"]), F.lit(0)).cast("int")))
