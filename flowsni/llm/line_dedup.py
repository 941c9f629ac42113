"""Finding lines that repeat earlier lines of the corpus, exactly or but for a few characters.

Lines within ``edits`` edits share at least one of ``edits + 1`` equal segments. Every line is indexed by
its length and each segment; it probes the lengths it may match with the substrings that can line up with
their segments. Lines that meet are verified with a bit-parallel edit distance along a narrow band.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsni.llm.texts import saved


def _segment(length: Column, edits: int, i: int) -> tuple[Column, Column]:
    """Start (from 0) and length of segment ``i`` of a line; the last segments are the longer ones."""
    sizes = [F.call_function("div", length + k, F.lit(edits + 1)).cast("int") for k in range(i + 1)]
    return sum(sizes[:-1], F.lit(0)), sizes[-1]


def _keys(line: Column, length: Column, edits: int, longest: int | None) -> Column:
    """The keys of a line, each with whether the line is ``indexed`` under it, as those of ``longest`` characters at most
    are; under the others it looks for lines of the same or a smaller length. If segment ``i`` is the first that is
    intact, at most ``i`` edits lie before it and ``edits - i`` after it, so it has moved by no more than either allows."""
    keys, short = [], F.lit(True) if longest is None else length <= longest
    for shorter in range(edits + 1):
        for i in range(edits + 1):
            start, size = _segment(length - shorter, edits, i)
            for moved in range(-edits, edits + 1):
                if abs(moved) <= i and abs(shorter - moved) <= edits - i:
                    key = F.xxhash64(F.lit(edits), length - shorter, F.lit(i), F.substr(line, start + 1 + moved, size))
                    indexed = F.lit(shorter == moved == 0) & short
                    keys.append(F.struct(F.lit(edits).alias("edits"), indexed.alias("indexed"), key.alias("key")))
    return F.array(*keys)


#: Frequent letters, whose counts tell most unlike lines apart.
LETTERS = "eaoinrstdlhucmpg"


def _letter_counts(line: Column) -> Column:
    """How often each of LETTERS occurs in the line, modulo 16, in four bits each."""
    counts = [
        F.shiftleft((F.octet_length(line) - F.octet_length(F.replace(line, F.lit(x), F.lit("")))).cast("long") % 16, 4 * i)
        for i, x in enumerate(LETTERS)
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), counts)


def _letters_agree(a: Column, b: Column, edits: Column) -> Column:
    """Whether two lines' letter counts allow ``edits`` edits, each of which changes two counts by one at most."""
    apart = F.lit(0)
    for i in range(len(LETTERS)):
        more = (F.shiftright(a, 4 * i).bitwiseAND(F.lit(15)) - F.shiftright(b, 4 * i).bitwiseAND(F.lit(15))).bitwiseAND(F.lit(15))
        apart += F.least(more, 16 - more)
    return apart <= 2 * edits


def edit_distance(a: str, b: str, edits: int) -> Column:
    """The edit distance of the columns ``a`` and ``b`` where it is at most ``edits``, else a larger number.
    Both strings have more than ``edits`` characters, and lengths that differ by no more.

    Column by column, the differences between vertical neighbours in the band of ``2 * edits + 1`` cells
    around the diagonal are held as bits. The distance is followed along the band's lower edge down to the
    last row, then along that row.
    """
    band, top = (1 << (2 * edits + 1)) - 1, 1 << (2 * edits)
    # Past either end of the string, get() is null, which no character equals.
    equal = " | ".join(f"if(get(x, i + {t - edits}) <=> c, {1 << t}, 0)" for t in range(2 * edits + 1))
    diagonal = f"(((((e & s.up) + s.up) ^ s.up) | e | s.down) & {band})"
    plus, minus = f"((s.down | ~(d | s.up)) & {band})", "(d & s.up)"
    last = f"shiftright({top}, s.i - (size(x) - {edits}) + 1)"  # the last row's bit, once the band is there
    moved = f"""named_struct('i', s.i + 1,
        'up', ({minus} | ~(shiftright(d, 1) | {plus})) & {band},
        'down', shiftright(d, 1) & {plus},
        'distance', s.distance + if(s.i < size(x) - {edits}, if(d & {top} = 0, 1, 0),
            if({plus} & {last} != 0, 1, 0) - if({minus} & {last} != 0, 1, 0)))"""
    start = f"named_struct('i', 0, 'up', {band & ~((1 << edits) - 1)}, 'down', 0, 'distance', {edits})"
    # transform() over one element gives a value that is used several times a name.
    step = f"get(transform(array({diagonal}), d -> {moved}), 0)"
    masks = f"transform(split({b}, ''), (c, i) -> {equal})"
    walked = f"aggregate({masks}, {start}, (s, e) -> {step}, s -> s.distance)"
    return F.expr(f"get(transform(array(split({a}, '')), x -> {walked}), 0)")


def _pieces_agree(a: str, b: str, edits: int, pieces: int = 8) -> Column:
    """Whether all but ``edits`` pieces of ``a`` stand in ``b``, moved by no more than ``edits`` characters:
    every edit spoils one piece at most, so strings that fail this are farther apart."""
    size = F.floor(F.length(a) / pieces).cast("int")
    intact = F.lit(0)
    for i in range(pieces):
        piece = F.substr(a, size * i + 1, size)
        same = [F.substr(b, size * i + 1 + moved, size) == piece for moved in range(-edits, edits + 1)]
        intact += reduce(or_, same).cast("int")
    return intact >= pieces - edits


def _has_content(line: Column) -> Column:
    """Whether a line has any character but blanks."""
    return line.rlike(r"[^\x20\x09-\x0D]")


def _sharing(lines: DataFrame, edits: int, per_edit: int) -> DataFrame:
    """The keys under which different lines meet, with the ``hash`` of each: ``edits`` (how many the key allows), ``key``,
    ``hash`` and ``indexed``. Few lines share a key with another, so only keys and hashes of all lines are moved, once."""
    text, size, keys = F.col("text"), F.col("size"), []
    for k in range(1, edits + 1):
        longest = None if k == edits else (k + 1) * per_edit - 1
        fits = size >= k * per_edit if longest is None else size.between(k * per_edit, longest + k)
        none = F.array().cast("array<struct<edits: int, indexed: boolean, key: bigint>>")
        keys.append(F.when(fits, _keys(text, size, k, longest)).otherwise(none))
    dealt = lines.select(F.xxhash64("text").alias("hash"), F.inline(F.concat(*keys))).repartition("key")
    bucket = Window.partitionBy("key")
    several = F.min("hash").over(bucket) < F.max("hash").over(bucket)
    met = dealt.withColumn("several", several & F.max("indexed").over(bucket)).where("several")
    return met.groupBy("edits", "key", "hash").agg(F.max("indexed").alias("indexed"))


def _lines_of(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """``text`` and ``letters`` of each ``wanted`` hash. The first 25 bits of the hashes, sent to all tasks as half a million
    numbers at most, tell which lines need not be moved."""
    place, bit = F.shiftrightunsigned("hash", 45).alias("place"), F.shiftrightunsigned("hash", 39).bitwiseAND(F.lit(63)).cast("int")
    marks = wanted.select(place, F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("mark"))
    marks = marks.groupBy("place").agg(F.bit_or("mark").alias("marks"))
    likely = lines.withColumn("place", place).join(F.broadcast(marks), "place").where(F.getbit("marks", bit) == 1)
    texts = likely.select("hash", "text").join(wanted, "hash").groupBy("hash").agg(F.min("text").alias("text"))
    return texts.withColumn("letters", _letter_counts(F.col("text")))


def _met(sharing: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of hashes, ``a`` below ``b``, of lines that may be similar."""
    keyed = sharing.join(texts.select("hash", "letters"), "hash")
    probe = keyed.select(F.col("key"), F.col("hash").alias("other"), F.col("letters").alias("theirs"))
    # Near copies of one text share most segments, so unlike lines are told apart where they meet.
    alike = _letters_agree(F.col("letters"), F.col("theirs"), F.col("edits"))
    met = keyed.where("indexed").join(probe, "key").where(F.expr("hash != other") & alike)
    return met.select(F.least("hash", "other").alias("a"), F.greatest("hash", "other").alias("b")).distinct()


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 2, per_edit: int = 10
) -> DataFrame:
    """The lines of ``docs`` that repeat an earlier line: one row each, with ``id_col``, ``line`` (from 0),
    ``first_id`` and ``first_line`` (the earliest line it repeats) and ``links``, the number of different
    lines similar to it.

    Lines end at line feeds; order is by id, then line. Every line that is not blank repeats equal ones. Two
    lines are similar within one edit for every ``per_edit`` characters of the shorter one, and ``edits`` at
    most: with fewer characters, one edit makes another word. Blank lines and null texts repeat nothing.
    All lines are judged as they stand in the input, also those that repeat others. Lines are told apart by
    64-bit hashes.
    """
    all_lines = docs.select(
        F.col(id_col).alias("id"), F.posexplode(F.split(F.coalesce(text_col, F.lit("")), "\n")).alias("line", "text")
    ).where(_has_content(F.col("text"))).withColumn("size", F.length("text"))
    lines = all_lines.select("id", "line", F.xxhash64("text").alias("hash"))
    at = F.struct("id", "line")

    long = all_lines.where(F.col("size") >= per_edit)
    sharing = saved(_sharing(long, edits, per_edit), "lines")
    texts = saved(_lines_of(long.withColumn("hash", F.xxhash64("text")), sharing.select("hash").distinct()), "lines")
    pairs = _met(sharing, texts)
    texts = texts.select("hash", "text")
    both = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    allowed = F.least(F.lit(edits), F.floor(F.least(F.length("left"), F.length("right")) / per_edit))
    likely = _pieces_agree("left", "right", edits)
    near = both.where(likely & (edit_distance("left", "right", edits) <= allowed)).select("a", "b")
    links = saved(near.union(near.select("b", "a")).toDF("hash", "other"), "lines")

    first = saved(lines.groupBy("hash").agg(F.min(at).alias("first"), F.count("*").alias("n")), "lines")
    others = links.join(first.select(F.col("hash").alias("other"), F.col("first").alias("theirs")), "other")
    others = others.groupBy("hash").agg(F.min("theirs").alias("theirs"), F.count("*").alias("links"))
    # Only lines that occur again or have a similar line can repeat one.
    known = first.join(others, "hash", "left").where((F.col("n") > 1) | F.col("links").isNotNull())
    known = known.select("hash", F.least("first", "theirs").alias("first"), F.coalesce("links", F.lit(0)).alias("links"))
    found = lines.join(known, "hash").where(at > F.col("first"))
    return found.select(
        F.col("id").alias(id_col), "line", F.col("first.id").alias("first_id"), F.col("first.line").alias("first_line"),
        F.col("links").cast("long").alias("links"),
    )


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules: int) -> DataFrame:
    """``docs`` without the lines found by :func:`repeated_lines`. A document of which only blank
    lines would be left is dropped, since its content stands elsewhere; one that repeats nothing is returned
    as it is."""
    found = repeated_lines(docs, id_col, text_col, **rules).groupBy(id_col).agg(F.collect_set("line")).toDF("id", "gone")
    rows = docs.select(F.struct("*").alias("row"))  # keeps the columns of ``docs`` apart from those added here
    text = F.col("row").getField(text_col)
    left = F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("gone", i))
    joined = rows.join(found, F.col("row").getField(id_col) == F.col("id"), "left")
    kept = joined.withColumn("left", F.when(F.col("gone").isNotNull(), left)).where(
        F.col("gone").isNull() | F.exists("left", _has_content)
    )
    text = F.when(F.col("gone").isNull(), text).otherwise(F.array_join("left", "\n"))
    return kept.select(F.col("row").withField(text_col, text).alias("row")).select("row.*")
