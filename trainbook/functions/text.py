"""Column expressions that turn note text into values.

Everything here builds JVM-side expressions (regular expressions and
higher-order array functions), so parsing runs inside the executors with no
Python in the data path. Notes are cut into lines and values into pieces, and
each piece is tested on its own. Only ASCII digits count as digits; white
space is what Unicode calls so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A number without sign, and the units of a workout.
NUMBER = r"^[0-9]+(\.[0-9]+)?\z"
UNITS = ["min", "km", "kcal"]

# Header values that stand for "no value".
NULL_WORDS = ["", "null", "~"]


# All characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def lstrip(c: Column) -> Column:
    """Remove leading white space."""
    return F.ltrim(c, F.lit(WHITE_SPACE))


def rstrip(c: Column) -> Column:
    """Remove trailing white space."""
    return F.rtrim(c, F.lit(WHITE_SPACE))


def normalize_text(c: Column) -> Column:
    """Drop one leading byte-order mark.

    CRLF line ends need no rewriting: header lines and bullet values are
    stripped of trailing whitespace, which removes the '\\r', and no pattern
    lets a name or key span one. Skipping the rewrite saves a pass over every
    (possibly very long) text.
    """
    return F.when(c.startswith("\ufeff"), F.substring(c, 2, 1 << 30)).otherwise(c)


def _clean_header_value(raw: Column) -> Column:
    v = F.regexp_replace(strip(raw), r"(?s) #.*", "")
    quoted = v.rlike(r'(?s)^".*"\z') | v.rlike(r"(?s)^'.*'\z")
    v = strip(F.when(quoted, F.regexp_extract(v, r"(?s)^.(.*).\z", 1)).otherwise(v))
    return F.when(v.isin(NULL_WORDS), F.lit(None).cast("string")).otherwise(v)


def header_entries(text: Column) -> Column:
    """Header of a normalised note as `array<struct<key, value>>`.

    Only a text that starts with '---' and has a later line starting '---'
    has a header. Each header line holding ':' gives a key (text before the
    first ':', trimmed) and a value (the rest, trimmed, a ' #' comment
    removed, one pair of surrounding quotes removed, '', 'null' and '~' as
    NULL). When a key repeats, the last line wins, so every key occurs once.
    """
    # The block ends at the first '\n---' after the opening '---'; plain
    # substring search stops there, so the rest of a long note is not scanned.
    end = F.locate("\n---", text, 4)
    has_header = text.startswith("---") & (end > 0)
    block = F.when(has_header, F.substring(text, F.lit(4), end - F.lit(4)))
    numbered = F.transform(F.split(block, "\n"), lambda line, i: F.struct(
        strip(F.substring_index(line, ":", 1)).alias("key"), (-i).alias("order"),
        line.contains(":").alias("has_colon"), line.alias("line")))
    # Sorting by (key, -position) puts each key's last line first, so a key's
    # winner is the element whose predecessor has another key: O(n log n).
    ordered = F.sort_array(F.filter(numbered, lambda e: e["has_colon"]))
    winners = F.filter(ordered, lambda e, i: (i == 0) | (F.get(ordered, i - 1)["key"] != e["key"]))
    unique = F.transform(winners, lambda e: F.struct(
        e["key"].alias("key"),
        _clean_header_value(F.regexp_replace(e["line"], r"^[^:]*:", "")).alias("value")))
    empty = F.array().cast("array<struct<key:string,value:string>>")
    return F.when(has_header, unique).otherwise(empty)


def body_text(text: Column) -> Column:
    """What follows the header's closing line in a normalised note; without a closed header, the whole text."""
    close = F.locate("\n---", text, 4)
    after = F.substring(text, close + 1, F.lit(1 << 30))
    line_end = F.locate("\n", after)
    rest = F.when(line_end > 0, F.substring(after, line_end + 1, F.lit(1 << 30))).otherwise("")
    return F.when(text.startswith("---") & (close > 0), rest).otherwise(text)


def plain_number(c: Column) -> Column:
    """A number as plain decimal text, without exponent and with every digit that its value needs; NULL if not finite."""
    text = c.cast("string")
    parts = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    piece = lambda i: F.regexp_extract(text, parts, i)
    power = piece(4).try_cast("int")
    digits = F.concat(piece(2), piece(3))
    whole = F.rpad(digits, power + 1, F.lit("0"))
    large = F.concat_ws(".", whole, F.nullif(F.substring(digits, power + 2, F.lit(400)), F.lit("")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    plain = F.when(~text.contains("E"), text).otherwise(F.concat(piece(1), F.when(power > 0, large).otherwise(small)))
    return F.when(text.rlike(r"^-?[0-9]"), F.regexp_replace(plain, r"\.0$", ""))


def header_value(entries: Column, key: str) -> Column:
    """Value of one header key (exact, case-sensitive name); NULL when absent."""
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == F.lit(key)), F.lit(1))["value"]


def field_entries(text: Column) -> Column:
    """All `name:: value` bullets of a normalised note, in order, as
    `array<struct<name, value>>`; names are trimmed, values lose trailing
    whitespace. A bullet is one line that starts with '-' or '*'; its name
    ends at the first ':', which a second one must follow."""
    def cut(line):
        rest = F.substring(line, 2, 1 << 30)
        name = F.substring_index(rest, "::", 1)
        return F.struct(name.alias("name"), F.substring(rest, F.length(name) + 3, F.lit(1 << 30)).alias("value"))

    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: x.contains("::")), lstrip)
    bullets = F.filter(F.transform(F.filter(lines, lambda x: x.startswith("-") | x.startswith("*")), cut),
                       lambda b: (b["name"] != "") & ~b["name"].contains(":"))
    return F.transform(bullets, lambda b: F.struct(
        strip(b["name"]).alias("name"), rstrip(F.ltrim(b["value"], F.lit(" \t"))).alias("value")))


def set_tokens(value: Column) -> Column:
    """Split a gym bullet on every comma, trim the pieces and drop empty ones."""
    return F.filter(F.transform(F.split(value, ","), strip), lambda t: t != F.lit(""))


def parse_sets(tokens: DataFrame, column: str) -> DataFrame:
    """Add `weight_kg` and `reps` of a set token, both NULL when it does not parse or the reps overflow INT.

    Reps stand alone or behind 'x', then with a weight before it, which may
    carry its unit.
    """
    sides, load, reps = F.col("_sides"), F.col("_load"), F.col("_reps")
    loaded = F.size(sides) == 2
    return (tokens.withColumn("_sides", F.split(F.lower(column), "x"))
            .withColumn("_reps", strip(F.element_at(sides, -1)))
            .withColumn("_load", F.when(loaded, strip(F.regexp_replace(strip(sides[0]), r"kg\z", ""))))
            .withColumn("reps", F.when(reps.rlike(r"^[0-9]+\z") & ((F.size(sides) == 1) | load.rlike(NUMBER)), reps.try_cast("int")))
            .withColumn("weight_kg", F.when(F.col("reps").isNotNull(), load.try_cast("double"))).drop("_sides", "_load", "_reps"))


def parse_measures(bullets: DataFrame, column: str) -> DataFrame:
    """Add `min`, `km` and `kcal` of a workout bullet, all NULL if one part is not a number with a known unit.

    Parts end where a comma is followed by white space. Of several parts with
    one unit, the last counts.
    """
    def read(part):
        number = F.regexp_replace(part, r"[A-Za-z]*\z", "")
        return F.struct(F.lower(F.substring(part, F.length(number) + 1, F.lit(1 << 30))).alias("unit"),
                        F.replace(strip(number), F.lit(","), F.lit(".")).alias("number"))

    parts = F.filter(F.transform(F.split(column, r"(?U),\s+"), strip), lambda p: p != F.lit(""))
    known = F.forall("_parts", lambda p: p["unit"].isin(UNITS) & p["number"].rlike(NUMBER))
    last = lambda unit: F.try_element_at(F.filter("_parts", lambda p: p["unit"] == unit), F.lit(-1))["number"]
    found = bullets.withColumn("_parts", F.transform(parts, read)).withColumn("_parts", F.when(known, F.col("_parts")))
    return found.select("*", *[last(unit).try_cast("double").alias(unit) for unit in UNITS]).drop("_parts")
