"""Finding pattern matches with their positions, in SQL expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

FOUND = "array<struct<start:int,stop:int,hit:string>>"


def find(text: Column, pattern: str, keep: Callable[[Column], Column], needs: str = "") -> Column:
    """Leftmost non-overlapping matches of `pattern` for which `keep(match)` holds.

    Positions count code points from 0; `stop` is exclusive. The text between
    matches gives their positions: a match starts where the texts and matches
    before it end. `needs` is a string that every match holds; texts without
    it, or without any match, are passed over quickly.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(gaps, hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))

    def step(acc, x):
        start = acc["at"] + x["gap"]
        stop = start + F.length(x["hit"])
        span = F.struct(start.alias("start"), stop.alias("stop"), x["hit"].alias("hit"))
        found = F.when(x["hit"].isNotNull() & keep(x["hit"]), F.array_append(acc["found"], span)).otherwise(acc["found"])
        return F.struct(F.coalesce(stop, acc["at"]).alias("at"), found.alias("found"))

    none = F.array().cast(FOUND)
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.contains(needs) & text.rlike(pattern), F.aggregate(steps, start, step, lambda acc: acc["found"])).otherwise(none)


def merged(kinds: dict[str, Column]) -> Column:
    """The spans of several kinds as one array of (start, rank, stop, kind, hit), ordered by start, then kind as listed."""
    def tag(found: Column, rank: int, kind: str) -> Column:
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["stop"].alias("stop"), F.lit(kind).alias("kind"),
            s["hit"].alias("hit")))

    tagged = [tag(found, rank, kind) for rank, (kind, found) in enumerate(kinds.items())]
    return F.sort_array(F.concat(*tagged))


def listed(spans: Column) -> Column:
    """Spans as text: `kind:start:stop`, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of `others`."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["stop"]) & (s["start"] < o["stop"])))


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
