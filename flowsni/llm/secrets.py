"""Secrets in texts: credentials by their form, and other random-looking strings by their entropy."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern and fewest characters (of the assigned value, or of the whole match).
FORMS = (("assign", ASSIGNMENT, 6), ("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]{24,}", 24))

#: Strings that may hold a random secret.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
#: Character class, pattern of strings wholly in it, bits per character from which a window of
#: WINDOW characters counts as random. Strings without digits that have five letters of one
#: case in a row are mostly words, alone or joined, and have a higher limit than other letters.
CLASSES = (
    ("digits", "^[0-9+/_=-]+$", 2.9), ("hexadecimal", "^[0-9a-fA-F]+$", 3.0),
    ("words", "^[^0-9]*([a-z]{5}|[A-Z]{5})[^0-9]*$", 4.0), ("letters", "^[^0-9]+$", 3.7), ("mixed", "[0-9]", 3.7),
)
WINDOW = 20
#: Random-looking strings that are no secrets: UUIDs, dated or versioned paths, placeholders.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|(19|20)[0-9]{2}[/-][01][0-9]"
    r"|(?i:example|placeholder|changeme|xxxx|01234567|abcdefgh)"
)

SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def _located(text: Column, matches: Column, kind: int) -> Column:
    """Where successive matches lie in the text, in code points from 0, the end exclusive. A match
    cannot occur earlier than where the pattern found it, so searching on from the last end is exact."""
    start = F.struct(F.lit(1).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, match: Column) -> Column:
        at = F.position(match, text, state["at"])
        end = at + F.length(match)
        span = F.struct(
            (at - 1).alias("start"), F.lit(kind).alias("kind"), (end - 1).alias("end"), match.alias("value")
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(matches, start, step, lambda state: state["spans"])


def peak_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    Moving the window by one character changes two counts, and with them the sum of
    ``count * log2(count)`` from which the entropy follows. Only the window's characters are kept and counted, so
    the time grows with the length of the text. Shorter texts give 0.
    """

    weights = [n * math.log2(n) if n else 0.0 for n in range(window + 2)]
    more = F.array(*(F.lit(b - a) for a, b in pairwise(weights)))  # what one more of n equal characters adds

    def count(state: Column, character: Column) -> Column:
        return F.size(F.filter(state["recent"], lambda c: c == character))

    def is_full(state: Column) -> Column:
        return F.size(state["recent"]) == window

    def least(state: Column) -> Column:
        return F.when(is_full(state), F.least(state["least"], state["weight"])).otherwise(state["least"])

    def step(state: Column, character: Column) -> Column:
        full, oldest = is_full(state), F.get(state["recent"], F.lit(0))
        lost = F.when(full, F.get(more, count(state, oldest) - 1)).otherwise(0.0)
        same = count(state, character) - F.when(full & (oldest == character), 1).otherwise(0)
        kept = F.when(full, F.slice(state["recent"], 2, window - 1)).otherwise(state["recent"])
        return F.struct(
            F.concat(kept, F.array(character)).alias("recent"),
            (state["weight"] - lost + F.get(more, same)).alias("weight"), least(state).alias("least"),
        )

    none = F.lit(window * math.log2(window))  # the weight of a window of equal characters, whose entropy is 0
    start = F.struct(F.array().cast("array<string>").alias("recent"), F.lit(0.0).alias("weight"), none.alias("least"))
    return F.aggregate(F.split(text, ""), start, step, lambda state: F.lit(math.log2(window)) - least(state) / window)


def _random(value: Column) -> Column:
    """Whether a string holds a window that is random for the narrowest character class it fits."""
    limit = F.lit(None).cast("double")
    for _, pattern, bits in reversed(CLASSES):
        limit = F.when(value.rlike(pattern), bits).otherwise(limit)
    return ~value.rlike(ALLOWED) & (peak_entropy(value) >= limit)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``secrets``: the spans found in the whole text, by start.

    Each span has ``kind``, ``start``, ``end`` (exclusive, in code points) and ``value``. Kinds are
    ``assign`` (a value given to a password, secret, token or API key), ``access`` (access key ids),
    ``hex`` (long hexadecimal strings) and ``entropy`` (other strings with a random-looking window that
    overlap none of the former). A null or empty text has none. An input column called ``secrets`` is
    replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = [c for c in docs.columns if c != "secrets"]
    found = docs.select(  # ``row`` keeps the columns of ``docs`` apart from those added here
        F.struct(*kept).alias("row"), text.alias("text"), *(F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"_{k}") for k, p, _ in FORMS),
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("_entropy"),
    )
    text = F.col("text")

    def long_enough(pattern: str, fewest: int) -> Callable[[Column], Column]:
        if pattern == ASSIGNMENT:
            return lambda s: F.length(F.regexp_extract(s["value"], pattern, 2)) >= fewest
        return lambda s: F.length(s["value"]) >= fewest

    spans = [
        F.filter(_located(text, F.col(f"_{kind}"), i), long_enough(pattern, fewest))
        for i, (kind, pattern, fewest) in enumerate(FORMS)
    ]
    found = found.select("row", "text", F.flatten(F.array(*spans)).alias("_base"), "_entropy")
    base = F.col("_base")
    other = F.filter(
        _located(text, F.col("_entropy"), len(FORMS)),
        lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])) & _random(s["value"]),
    )
    kinds = F.array(*(F.lit(k) for k, *_ in FORMS), F.lit("entropy"))
    named = F.transform(
        F.array_sort(F.concat(base, other)),
        lambda s: F.struct(F.get(kinds, s["kind"]).alias("kind"), s["start"], s["end"], s["value"]),
    )
    return found.select("row.*", named.alias("secrets"))
