"""Finding and removing lines that repeat an earlier line exactly or within a few edits.

Lines within ``edits`` edits of one another share a segment: the shorter line is cut
into ``edits + 1`` segments, and one of them occurs in the longer line near its old
place.  Those substrings, with the segment's number and line length, are the keys of
an edit-distance join over the distinct lines.  Links can chain lines that have little in
common, so the lines of a chain are then gone through in order: one repeats only what
is itself close to it and stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.common import WORD_CHAR, id_filter, id_order, keyed_rows, may_be_in, settled, stored
from martkit.llm.linking import linked_components, shared_keys

#: Lines with fewer characters repeat only what equals them: a few edits make short ones another text.
MIN_CHARS = 30
EDITS = 2
#: Lines of a chain that one row goes through in order; the others are compared with what stays of them.
BATCH = 200


def segment_keys(line: Column, edits: int = EDITS) -> Column:
    """Keys of a line; two lines within ``edits`` edits of each other have one in common."""
    size, keys = F.length(line), []
    for shorter in range(edits + 1):
        indexed = size - shorter
        for i in range(edits + 1):
            start = i * F.floor(indexed / (edits + 1)) + F.greatest(
                F.lit(0), i - (edits + 1 - F.pmod(indexed, F.lit(edits + 1))))
            length = F.floor((indexed + i) / (edits + 1))
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                keys.append(F.xxhash64(indexed, F.lit(i), F.substring(
                    line, (start + shift + 1).cast("int"), length.cast("int"))))
    return F.array_distinct(F.array(*keys))


def parity(units: Column) -> Column:
    """64 bits, each the parity of the units (words or characters) that hash to it."""
    bit = lambda x: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(x), F.lit(64)).cast("int"))
    return F.aggregate(units, F.lit(0).cast("long"), lambda bits, x: bits.bitwiseXOR(bit(x)))


def close_lines(x: Column, y: Column, edits: int) -> Column:
    """Whether two lines (structs of :func:`near_lines`) are within ``edits`` edits.

    An edit changes at most three word parities and two character parities, which spares
    most pairs the distance.  The distance looks at cells near the diagonal alone.
    """
    differ = lambda name: F.bit_count(x[name].bitwiseXOR(y[name]))
    return (differ("words") <= 3 * edits) & (differ("chars") <= 2 * edits) & (F.levenshtein(x["line"], y["line"], edits) >= 0)


def lines_of(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Long enough lines of ``docs``: its columns but ``text``, ``line_no`` (from 0), ``line`` and ``line_id`` (its hash)."""
    others = [c for c in docs.columns if c != "text"]
    lines = docs.select(*others, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.length("line") >= min_chars).withColumn("line_id", F.xxhash64("line"))


def near_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Distinct lines that links of at most ``edits`` edits connect: ``id``, ``component`` and ``sign`` (for :func:`close_lines`)."""
    lines = lines_of(docs.select("text"), min_chars).select("line_id", "line")
    distinct = lines.groupBy("line_id").agg(F.first("line").alias("line"))
    shared = shared_keys(distinct.select(F.col("line_id").alias("id"), F.explode(segment_keys(F.col("line"), edits)).alias("key")))
    ids = shared.select("id").distinct()
    texts = lines.select("*", id_filter(ids).alias("listed")).where(may_be_in(F.col("listed"), F.col("line_id"))) \
        .join(ids, F.col("line_id") == F.col("id"), "left_semi").groupBy("line_id").agg(F.first("line").alias("line"))
    signs = stored(texts.select(F.col("line_id").alias("id"), F.struct(
        parity(F.split("line", " ")).alias("words"), parity(F.split("line", "")).alias("chars"), "line").alias("sign")), "line-signs")
    return linked_components(shared, signs, lambda x, y: close_lines(x, y, edits), lambda pairs: pairs).join(signs, "id")


def close_firsts(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """``line_id`` and ``kept``, the place of the first staying line within ``edits`` edits, of each line that goes.

    ``lines`` has ``line_id``, ``component``, ``place`` and ``sign``.  A line stays unless
    it is close to an earlier one that stays.  Each round settles the earliest open lines
    of every component, then compares all its open lines with those that stay.
    """
    close = lambda x: lambda k: close_lines(k["sign"], x, edits)
    rank = F.row_number().over(Window.partitionBy("component").orderBy("place"))
    lines, found = stored(lines, "linked-lines"), None
    while found is None or not lines.isEmpty():
        early = lines.withColumn("rank", rank).where(F.col("rank") <= BATCH).groupBy("component").agg(
            F.sort_array(F.collect_list(F.struct("place", "sign"))).alias("early"))
        staying = early.select("component", F.aggregate("early", F.slice("early", 1, 0), lambda kept, x: F.when(
            F.exists(kept, close(x["sign"])), kept).otherwise(F.concat(kept, F.array(x)))).alias("staying"))
        settled = stored(lines.join(staying, "component").select(
            *lines.columns, F.get(F.filter("staying", close(F.col("sign"))), F.lit(0))["place"].alias("kept")), "settled-lines")
        gone = settled.where("kept < place").select("line_id", "kept")
        found = gone if found is None else found.unionAll(gone)
        lines = settled.where("kept IS NULL").drop("kept")
    return found


def repeats(rows: DataFrame, edits: int, min_chars: int, shortest: int) -> DataFrame:
    """``place`` of every line occurrence that repeats an earlier one, and the place ``first`` of that.

    ``rows`` has ``row_key``, ``doc_id`` and ``text``; a place is the struct ``row`` (of
    :func:`id_order`) and ``line_no``, and places are in this order.  Lines of fewer than
    ``min_chars`` characters repeat equal ones alone; those below ``shortest`` are left out.
    """
    return settled(lambda: _repeats(rows, edits, min_chars, shortest), "line-repeats")


def _repeats(rows: DataFrame, edits: int, min_chars: int, shortest: int) -> DataFrame:
    place = F.struct(id_order("doc_id", "row_key").alias("row"), "line_no").alias("place")
    places = lines_of(rows, shortest).where((F.length("line") >= min_chars) | F.col("line").rlike(WORD_CHAR))
    places = stored(places.select(place, "line_id"), "line-places")
    firsts = places.groupBy("line_id").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    near = near_lines(rows, edits, min_chars).withColumnRenamed("id", "line_id").join(firsts, "line_id")
    near = close_firsts(near.select("line_id", "component", F.col("first").alias("place"), "sign"), edits)
    firsts = firsts.join(near, "line_id", "left").where("n > 1 OR kept IS NOT NULL").select(
        "line_id", F.coalesce("kept", "first").alias("first"))
    return places.join(firsts, "line_id").where("place > first").select("place", "first")


def repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every line occurrence that repeats an earlier one.

    Returns ``doc_id``, ``line_no``, and ``first_doc_id`` and ``first_line_no`` of the line it
    repeats: the first, in the order of document and line, that is equal or within ``edits``
    edits and no repeat itself.  Lines below ``min_chars`` characters repeat equal ones
    alone; blank lines and null texts have none.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row_key"), "doc_id", "text")
    return repeats(rows, edits, min_chars, 1).select(
        "place.row.doc_id", "place.line_no", F.col("first.row.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"))


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; documents left without text go.

    Lines below ``min_chars`` characters stay: list items, brackets or names recur without
    being copied.  Columns stay as they are, and so do texts without repeated lines.
    """
    rows = keyed_rows(docs)
    gone = repeats(rows.select("row_key", "row.doc_id", "row.text"), edits, min_chars, min_chars) \
        .groupBy(F.col("place.row.row_key").alias("row_key")).agg(F.collect_set("place.line_no").alias("gone"))
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda x, i: ~F.array_contains("gone", i)), "\n")
    changed = rows.join(gone, "row_key", "left").select(F.when(F.col("gone").isNull(), F.col("row")).otherwise(
        F.col("row").withField("text", kept)).alias("row"), F.col("gone").isNotNull().alias("cut"))
    return changed.where("NOT cut OR trim(row.text) <> ''").select("row.*")
