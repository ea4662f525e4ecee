"""Connected groups of similar items, found through shared keys without listing all pairs.

Items that may be similar share a key.  Each key's items are first compared with its
best connected item alone, and what is alike is joined into components.  Only keys whose
items still lie in different components are then compared in full, across components.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every item in ``links`` (``a``, ``b``).

    Each round links every item's neighbours to the smallest one, first the larger then
    the smaller neighbours; paths at least halve, and stars are left at the end.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .unionAll(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        edges = stored(smaller, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def shared_keys(keyed: DataFrame) -> DataFrame:
    """The rows of ``keyed`` (``id``, ``key``) whose key has several ids, stored.

    Keys with the same ids become one, so a passage that the same texts share counts once
    and not with each of its words.  The new key is a hash of the ids; should two hashes be
    equal, their ids are compared needlessly and no link is lost.
    """
    same = Window.partitionBy("key")
    found = keyed.select("id", F.min("id").over(same).alias("lo"), F.max("id").over(same).alias("hi"),
                         F.bit_xor(F.xxhash64("id")).over(same).alias("key"))
    return stored(found.where("lo < hi").select("id", "key").distinct(), "shared-keys")


#: Earlier keys of its item that a row remembers, so that two items leave a join about once.
REMEMBERED_KEYS = 8


def with_earlier_keys(members: DataFrame) -> DataFrame:
    """``members`` (``id``, ``key``, ...) with ``earlier``, the item's keys that come right before this one."""
    before = Window.partitionBy("id").orderBy("key").rowsBetween(-REMEMBERED_KEYS, -1)
    return members.withColumn("earlier", F.collect_list("key").over(before))


def open_pairs(members: DataFrame, may_link: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs ``a``, ``b`` (a > b) of items with a common key in different components, unless ``may_link`` rules them out.

    Long passages give two items many common keys.  Where their ``earlier`` keys overlap, the
    items met before, so the pair is left out here; at their first common key none overlap.
    """
    one, other = members.alias("x"), members.alias("y")
    return one.join(other, (F.col("x.key") == F.col("y.key")) & (F.col("x.id") > F.col("y.id"))
                    & (F.col("x.component") != F.col("y.component")) & ~F.arrays_overlap("x.earlier", "y.earlier")
                    & may_link(F.col("x.sign"), F.col("y.sign"))) \
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def _centres(members: DataFrame) -> DataFrame:
    """The best connected item of each key: ``key``, ``centre``, ``centre_component``.

    An item counts as connected by the sizes of its keys.  The text from which many
    copies were edited keeps all its keys, so it comes before the copies.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("n"))
    degrees = members.join(sizes, "key").groupBy("id").agg(F.sum("n").alias("degree"))
    return members.join(degrees, "id").groupBy("key").agg(
        F.max(F.struct("degree", "id", "component", "sign")).alias("best")).select(
            "key", F.col("best.id").alias("centre"), F.col("best.component").alias("centre_component"),
            F.col("best.sign").alias("centre_sign"))


def linked_components(shared: DataFrame, signs: DataFrame, may_link: Callable[[Column, Column], Column],
                      similar: Callable[[DataFrame], DataFrame], rounds: int = 1) -> DataFrame:
    """Components of the links that ``similar`` finds among items with a common key.

    ``shared`` comes from :func:`shared_keys`; ``signs`` has ``id`` and ``sign``, a short
    description by which ``may_link`` rules pairs out before they leave the join.  ``similar`` takes distinct pairs ``a``, ``b`` (a > b) and returns those
    alike.  ``rounds`` times, each key's items are compared
    with its centre alone; what then lies in different components is compared in full.
    """
    members = stored(shared.join(signs, "id").withColumn("component", F.col("id")), "signed-keys")
    links = None
    ordered = (F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
    for _ in range(rounds):
        pairs = members.join(_centres(members), "key").where("component <> centre_component") \
            .where(may_link(F.col("sign"), F.col("centre_sign"))) \
            .select(F.col("id").alias("x"), F.col("centre").alias("y")).select(*ordered).distinct()
        new = stored(similar(pairs), "similar")
        links = new if links is None else links.unionAll(new)
        members = members.drop("component").join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
        open_keys = members.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
        members = stored(members.join(open_keys.select("key"), "key"), "open-keys")
    rest = open_pairs(stored(with_earlier_keys(members), "remembered-keys"), may_link).distinct()
    return components(links.unionAll(similar(rest)))
