"""Column helpers and work tables shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import delete_folder, work_area

#: A character that is neither blank nor tab to carriage return: part of a word.
WORD_CHAR = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used inside a lambda would otherwise be computed again for
    every element that the lambda visits.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text, runs of ``WORD_CHAR``; a null text has none.

    Splitting at single blanks spares the regex engine most of the work.
    """
    return F.array_remove(F.split(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " "), " "), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z alone, leaving every other letter as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def total(values: Column, zero: Column) -> Column:
    """Sum of an array; ``zero`` sets the type and the sum of an empty array."""
    return F.aggregate(values, zero, lambda a, x: a + x)


#: Folders of work tables, for :func:`settled` to clear.
_made: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work area and read it back.

    Cuts the lineage: a lost executor costs only the files' rereading.  The shuffle files of
    the write are deleted once it is done.
    """
    spark: SparkSession = df.sparkSession
    path = work_area(spark, name)
    _made.append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite").parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(compute: Callable[[], DataFrame], name: str) -> DataFrame:
    """The result of ``compute`` stored, and the work tables that it made on the way deleted."""
    earlier = len(_made)
    result = stored(compute(), name)
    for path in _made[earlier:-1]:
        delete_folder(result.sparkSession, path)
    del _made[earlier:-1]
    return result


#: Work tables and results of the steps run so far with :func:`step`.
_of_steps: list[str] = []


def step(docs: DataFrame, compute: Callable[[], DataFrame]) -> DataFrame:
    """The result of ``compute``, one step of a job that stores each step's rows before the next begins.

    Tables that earlier steps left behind are deleted first, apart from those that ``docs`` reads.
    """
    read = {f.split("/")[-2] for f in docs.inputFiles()}
    for path in [p for p in _of_steps if p.split("/")[-1] not in read]:
        delete_folder(docs.sparkSession, path)
        _of_steps.remove(path)
    earlier = len(_made)
    result = compute()
    _of_steps.extend(_made[earlier:])
    return result


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``docs`` stored as ``row_key`` (never null, its own for each row) and the struct ``row``.

    Tells rows apart whose ``doc_id`` is null or repeated.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row")), "keyed-rows")


def id_order(doc_id: str, row_key: str) -> Column:
    """Rows in the order of their ids, null last, then of their keys."""
    return F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("doc_id"), F.col(row_key).alias("row_key"))


#: Size of the bit filter: 4 million bits in 65,536 numbers.
FILTER_WORDS = 65_536


def id_filter(ids: DataFrame) -> Column:
    """A bit filter of the first column of ``ids``, as a scalar subquery of fixed size.

    Rows that :func:`may_be_in` rejects are not in ``ids``, so they need not be shuffled
    to a join.
    """
    bit = F.pmod(F.xxhash64(ids.columns[0]), F.lit(64 * FILTER_WORDS)).cast("int")
    set_bits = ids.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("bits"))
    every = ids.sparkSession.range(FILTER_WORDS).select(F.col("id").cast("int").alias("word"))
    return every.join(set_bits, "word", "left").na.fill(0, ["bits"]).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"])).scalar()


def may_be_in(bits: Column, value: Column) -> Column:
    """Whether the filter ``bits`` may hold ``value``; wrong only by saying yes."""
    bit = F.pmod(F.xxhash64(value), F.lit(64 * FILTER_WORDS)).cast("int")
    return F.getbit(F.get(bits, F.floor(bit / 64).cast("int")), F.pmod(bit, F.lit(64))) == 1
