"""Built-in column expressions used by the jobs; all stay inside whole-stage codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsni.schema import DEFAULT_SEED, FEATURES

_TWO_POW_32 = 4294967296.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_counter(c: str | Column) -> Column:
    """True when a counter is usable: not null, not NaN, finite and not negative.

    Spark orders NaN above every number, including +Infinity, so ``c < inf`` rejects NaN and
    infinity in one comparison; null compares as unknown and is mapped to false.
    """
    c = _col(c)
    return F.coalesce((c >= F.lit(0.0)) & (c < F.lit(float("inf"))), F.lit(False))


def all_valid(features: Sequence[str] = FEATURES) -> Column:
    """True when every feature of the row is a valid counter."""
    cond = F.lit(True)
    for f in features:
        cond = cond & valid_counter(f)
    return cond


def invalid_slots(features: Sequence[str] = FEATURES) -> Column:
    """Ascending array of the slots whose counter is invalid (empty when all are valid)."""
    return F.filter(
        F.array(*[F.when(~valid_counter(f), F.lit(i)) for i, f in enumerate(features)]),
        lambda x: x.isNotNull(),
    )


def is_labelled(c: str | Column) -> Column:
    """A server name counts as a label unless it is null or empty; '-' is a label."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def has_name(c: str | Column) -> Column:
    """True when the client sent a server name: not null, not empty and not the placeholder '-'."""
    return is_labelled(c) & (_col(c) != "-")


def draw_bits(purpose: str, keys: Sequence[str | Column], seed: int = DEFAULT_SEED) -> Column:
    """The 32-bit integer behind ``draw``: first 8 hex digits of md5('<purpose>:<seed>:<key>')."""
    text = F.concat_ws(":", F.lit(purpose), F.lit(str(seed)), *[_col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def draw(purpose: str, keys: Sequence[str | Column], seed: int = DEFAULT_SEED) -> Column:
    """Reproducible per-row uniform draw in [0, 1).

    Unlike ``rand`` or ``randomSplit`` it depends only on the row's key, never on partitioning,
    so a rerun on another cluster layout picks the same rows. Different purposes give
    independent draws.
    """
    return draw_bits(purpose, keys, seed).cast("double") / F.lit(_TWO_POW_32)


def scaled(c: str | Column, scale: float | Column) -> Column:
    """sqrt(x / scale): maps [0, max] onto [0, 1]; values above the stored maximum exceed 1."""
    s = scale if isinstance(scale, Column) else F.lit(float(scale))
    return F.sqrt(_col(c) / s)


#: A decimal number; a cast alone would also take suffixes such as ``12d`` and hexadecimal notation.
DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def counter_from_text(c: str | Column) -> Column:
    """Read a raw counter field as a double; null for '-', empty, 'nan', unparseable,
    infinite or negative text."""
    v = F.when(_col(c).rlike(DECIMAL), _col(c).try_cast("double"))
    return F.when((v >= F.lit(0.0)) & (v < F.lit(float("inf"))), v)


def ms_text_to_timestamp(c: str | Column) -> Column:
    """Milliseconds since the epoch written with up to three decimals, as an exact UTC
    microsecond timestamp; null when unparseable."""
    ms = _col(c).try_cast("decimal(23,3)")
    return F.timestamp_micros((ms * F.lit(1000)).try_cast("long"))
