"""Finding licence notices in documents, on one line or wrapped over several.

A logistic regression over hashed word n-grams tells the licence families and ordinary
text apart.  It learns from the notice templates below, whole and in part, and from every
ordinary paragraph of the corpus with a word on rights, which any notice has.  A predicted family counts when the
paragraph shares enough word pairs with one of its templates and names that family
alone; any other notice is ``unknown``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.common import let, stored

#: Opening or short notices of common licences, by family.
TEMPLATES = {
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ),
    "bsd": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ),
    "mit": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "mpl-2.0": (
        "Released under the Mozilla Public License 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
}

#: Words and word pairs that name a family, as its neighbours' notices are worded much alike.
NAMES = {
    "agpl": ("gnu affero",),
    "apache-2.0": ("apache license",),
    "bsd": ("bsd license", "binary forms"),
    "cc-by": ("cc by", "commons attribution"),
    "cc-by-nc": ("by-nc", "attribution-noncommercial"),
    "cc-by-sa": ("by-sa", "attribution-sharealike"),
    "gpl": ("gnu general",),
    "lgpl": ("gnu lesser",),
    "mit": ("mit license", "granted free"),
    "mpl-2.0": ("mozilla public",),
}

#: Notices of no listed family, which teach the class ``unknown``.
OTHER_NOTICES = (
    "All rights reserved.",
    "Licensed under the terms of the license agreement that accompanies this work.",
    "This material may not be copied or redistributed without written permission.",
    "Use of this document is subject to the publisher's licence terms.",
)

#: Ordinary sentences with the words of notices, which teach the class ``none``.
ORDINARY_MENTIONS = (
    "His driving licence expired in May and he had to take the bus.",
    "You need a valid driver's license to rent a car at the airport.",
    "The angler showed her fishing licence to the warden.",
    "The council granted the restaurant a licence to sell alcohol.",
    "The pub lost its license after complaints from the neighbours.",
    "Every household with a television pays a licence fee.",
    "The film takes some poetic licence with the facts.",
    "She is a licensed nurse and works at the hospital.",
    "The airline lost its operating licence last year.",
    "The minister wants to change copyright law and the permission rules for museums.",
    "He asked for permission to leave and was granted a free afternoon.",
    "The firm renewed its mining licence for another ten years.",
)


@dataclass(frozen=True)
class LicenseScan:
    """Settings of the classifier."""

    features: int = 1 << 14
    #: Weight of a notice given here, against 1 at most for a paragraph of the corpus.  Ordinary sentences given here, and
    #: all paragraphs of the corpus together, weigh no more than these notices do.
    given_weight: float = 20.0
    #: Least probability of being a notice, raised by the calibration.
    min_probability: float = 0.5
    #: Greatest value that the calibration gives it: unlisted notices may hide among the ordinary paragraphs.
    max_probability: float = 0.9
    #: Share of ordinary paragraphs on rights that the calibration lets pass for notices.
    false_rate: float = 0.01
    #: Word pairs of one template that keep a paragraph from counting as ordinary text.
    notice_pairs: int = 3
    #: Least share of a template's word pairs that a paragraph must hold to confirm it.
    min_overlap: float = 0.6


#: Lower-case wording on rights, found in every notice.
ON_RIGHTS = r"licen[cs]|permi(ssion|tted)|redistribut|rights reserved|copyright|©|cc by|creative commons|public domain"

#: Lines and characters of the longest paragraph joined from several lines; it holds any template wrapped at 30 columns or more.
JOINED_LINES = 6
JOINED_CHARS = 320


def tokens_of(text: Column) -> Column:
    """Lower-case words and word pairs of a paragraph; digits, dots and hyphens may be inside a word."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?=$|[^\p{L}\p{N}])"), "")
    return let(words, lambda w: F.concat(w, F.slice(F.transform(w, lambda x, i: F.concat_ws(
        " ", x, F.get(w, i + 1))), F.lit(1), F.greatest(F.size(w) - 1, F.lit(0)))))


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """Each line that holds a letter, alone and joined with the lines that follow it.

    Returns ``row_key`` (one for each row of ``docs``), ``doc_id``, ``paragraph_no`` (first
    line, from 0), ``n_lines`` and ``paragraph``.  Blank lines are never joined.
    """
    following = let(F.split("text", "\n"), lambda lines: F.transform(lines, lambda x, i: F.slice(lines, i + 1, JOINED_LINES)))
    rows = docs.select(F.monotonically_increasing_id().alias("row_key"), "doc_id", "text")
    lines = rows.select("row_key", "doc_id", F.posexplode(following).alias("paragraph_no", "lines")) \
        .where(F.get("lines", F.lit(0)).rlike(r"\p{L}"))
    joined = [F.when(F.lit(n == 1) | ((F.size("lines") >= n) & (F.length(text) <= JOINED_CHARS) & F.get("lines", F.lit(n - 1)).rlike(r"[\p{L}\p{N}]")),
                     F.struct(F.lit(n).alias("n_lines"), text.alias("paragraph")))
              for n in range(1, JOINED_LINES + 1) for text in [F.array_join(F.slice("lines", 1, n), "\n")]]
    # A blank line ends the paragraph for all longer ones too.
    whole = let(F.array(*joined), lambda found: F.slice(found, F.lit(1), F.coalesce(F.nullif(F.array_position(
        F.transform(found, lambda x: x.isNull()), F.lit(True)), F.lit(0)) - 1, F.lit(JOINED_LINES)).cast("int")))
    return lines.select("row_key", "doc_id", "paragraph_no", F.explode(whole).alias("found")).select(
        "row_key", "doc_id", "paragraph_no", "found.*")


def paragraphs_on_rights(docs: DataFrame) -> DataFrame:
    """The :func:`paragraphs_of` all ``docs`` that hold wording on rights; no other text is cut into paragraphs."""
    return paragraphs_of(docs.where(F.lower("text").rlike(ON_RIGHTS))).where(F.lower("paragraph").rlike(ON_RIGHTS))


def template_grams(spark: SparkSession) -> Column:
    """The templates as an array of ``family``, ``grams`` (words and word pairs) and ``pairs``."""
    rows = spark.createDataFrame([(family, t) for family, ts in TEMPLATES.items() for t in ts], "family string, template string")
    return rows.select("family", F.array_distinct(tokens_of(F.col("template"))).alias("grams")).agg(F.collect_list(F.struct(
        "family", "grams", F.filter("grams", lambda g: g.contains(" ")).alias("pairs")))).scalar()


def train(docs: DataFrame, scan: LicenseScan = LicenseScan()) -> tuple[LogisticRegressionModel, list[str], float]:
    """The fitted model, its class names, and the least probability of a notice.

    The classes start with ``none`` (ordinary text) and ``unknown``.  All ordinary paragraphs of
    ``docs`` on rights train the model, equal ones as one row of their joint weight.  At most
    ``false_rate`` of them exceed the probability, up to ``max_probability``.  Paragraphs that
    share word pairs with a template are not ordinary text.
    """
    names = ["none", "unknown", *TEMPLATES]
    notices = [(1.0, t) for t in OTHER_NOTICES] + [(float(i + 2), t) for i, ts in enumerate(TEMPLATES.values()) for t in ts]
    # Notices are seen whole and without their first or last words, as documents quote them.
    parts = [(label, " ".join(words[a : len(words) - b])) for label, text in notices for words in [text.split()]
             for a in range(3) for b in range(3) if len(words) - a - b >= 3]
    spark = docs.sparkSession
    weight = scan.given_weight * len(parts)
    given = [(label, text, scan.given_weight) for label, text in parts] + [(0.0, text, weight / len(ORDINARY_MENTIONS)) for text in ORDINARY_MENTIONS]
    like_notice = F.lower("paragraph").rlike(
        r"(licen[cs]ed|released|available|distributed) under|licen[cs]e (terms|agreement)|terms of|rights reserved|copyright (\(c\)|©|\d)|redistribut")
    quotes = F.exists("templates", lambda t: F.size(F.array_intersect(t["pairs"], "tokens")) >= scan.notice_pairs)
    found = paragraphs_on_rights(docs).where(~like_notice).groupBy("paragraph").agg(F.count("*").alias("copies")).select(
        "copies", tokens_of(F.col("paragraph")).alias("tokens"), template_grams(spark).alias("templates"))
    ordinary = stored(found.where(~quotes).select("copies", "tokens"), "license-ordinary")
    copies = ordinary.agg(F.sum("copies")).first()[0] or 1
    rows = spark.createDataFrame(given, "label double, paragraph string, weight double") \
        .select("label", "weight", tokens_of(F.col("paragraph")).alias("tokens")).coalesce(1) \
        .unionAll(ordinary.select(F.lit(0.0), F.col("copies") * min(1.0, weight / copies), "tokens"))
    fit = LogisticRegression(weightCol="weight", family="multinomial", regParam=1e-4, maxIter=40)
    model = fit.fit(_features(scan).transform(rows))
    # Rounded, so that however many paragraphs there are, few different values are ranked.
    others = scored(ordinary, model, scan).select(F.round("probability", 4).alias("probability"), "copies").agg(
        F.percentile("probability", 1 - scan.false_rate, F.col("copies"))).first()[0]
    return model, names, max(scan.min_probability, min(others or 0.0, scan.max_probability))


def scored(tokens: DataFrame, model: LogisticRegressionModel, scan: LicenseScan) -> DataFrame:
    """``tokens`` with the class probabilities ``p`` and the ``probability`` of a notice."""
    found = model.transform(_features(scan).transform(tokens))
    return found.select(*tokens.columns, vector_to_array("probability").alias("p")).withColumn("probability", 1 - F.get("p", F.lit(0)))


def _features(scan: LicenseScan) -> HashingTF:
    return HashingTF(inputCol="tokens", outputCol="features", numFeatures=scan.features, binary=True)


def find_licenses(docs: DataFrame, scan: LicenseScan = LicenseScan()) -> DataFrame:
    """One row per licence notice in ``docs``.

    Returns ``doc_id``, ``paragraph_no`` (its first line), ``family`` (``unknown`` when no
    template and name of the predicted family confirm it), ``probability`` (of being a notice),
    ``overlap`` (share of the closest template's words and word pairs) and ``paragraph``.
    Of paragraphs that share lines, the one that confirms most of a template counts, then
    the shortest.  Null and empty texts have no paragraphs.
    """
    model, names, least = train(docs, scan)
    odds = scored(paragraphs_on_rights(docs).withColumn("tokens", tokens_of(F.col("paragraph"))), model, scan).where(F.col("probability") > least)
    best = F.array_max(F.transform("templates", lambda t: let(F.size(F.array_intersect(t["grams"], "tokens")), lambda n: F.struct(
        (n / F.size(t["grams"])).alias("overlap"), n.alias("shared"), t["family"].alias("family")))))
    likeliest = F.get(F.array(*map(F.lit, names)), (F.array_position("p", F.array_max(F.slice("p", 2, len(names) - 1))) - 1).cast("int"))
    named = F.array_compact(F.array(*[F.when(F.arrays_overlap("tokens", F.array(*map(F.lit, names_of))), F.lit(family))
                                      for family, names_of in NAMES.items()]))
    confirmed = (F.col("best.overlap") >= scan.min_overlap) & (F.col("best.family") == F.col("predicted")) & (named == F.array("predicted"))
    found = odds.select("*", template_grams(docs.sparkSession).alias("templates"), likeliest.alias("predicted")).select("*", best.alias("best")).select(
        "row_key", "doc_id", F.struct(
            F.when(confirmed, F.col("best.shared")).otherwise(0).alias("confirmed"), (-F.col("n_lines")).alias("shortness"), "probability",
            "paragraph_no", F.when(confirmed, F.col("predicted")).otherwise("unknown").alias("family"),
            F.col("best.overlap").alias("overlap"), "paragraph").alias("notice"))
    apart = lambda x: lambda k: (k["paragraph_no"] >= x["paragraph_no"] - x["shortness"]) | (x["paragraph_no"] >= k["paragraph_no"] - k["shortness"])
    notices = found.groupBy("row_key").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list("notice"), False).alias("found")) \
        .select("doc_id", F.explode(F.aggregate("found", F.slice("found", 1, 0), lambda kept, x: F.when(
            F.forall(kept, apart(x)), F.concat(kept, F.array(x))).otherwise(kept))).alias("notice"))
    return notices.select("doc_id", *[f"notice.{c}" for c in ("paragraph_no", "family", "probability", "overlap", "paragraph")])
