"""Corpus operators against plain Python versions on small rows, odd ones included."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martkit.llm import jaccard, language, licenses, line_dedup, mixing, packing, quality, queries, secret_scan, topk, urls
from martkit.llm.common import settled, step, stored, words_of
from martkit.llm.linking import open_pairs, with_earlier_keys

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "the quick brown fox jumps over the lazy dog while seven small birds sing near an old stone bridge at dawn and nobody"


def documents(spark, texts):
    """Documents 0, 1, ... with a column that clashes with names the operators use."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, component string")


ODD = [None, "", " \n\t ", "one", PROSE, PROSE, PROSE.upper(), "a b " * 3000, "é\x0bü # $ x\n\nx\nx", "the same words here again " * 9]


def test_quality_statistics(spark):
    docs = documents(spark, ODD)
    rows = {r.doc_id: r for r in quality.judge(docs, docs.where("doc_id = 4")).select("row.doc_id", "judged.counts.*", "judged.*").collect()}
    for i, text in enumerate(ODD):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert rows[4].kept and rows[5].kept and not rows[0].kept
    assert quality.keep_good(docs, docs.where("false")).columns == docs.columns
    assert quality.judge(docs.where("false"), docs).count() == 0


def test_url_rules_and_models(spark):
    parts = spark.createDataFrame([("HTTP://WWW.A.Net/En/x?q#f",), ("no scheme",), (None,), ("x://h?p=/1",)], "url string") \
        .select(urls.host_of(F.col("url")), urls.path_of(F.col("url"))).collect()
    assert [tuple(r) for r in parts] == [("www.a.net", "/En/x"), ("", ""), ("", ""), ("h", "")]
    pages = spark.createDataFrame([(i, f"https://{'shop' if i % 2 else 'news'}{i}.{'bad' if i % 2 else 'good'}/{'buy' if i % 2 else 'story'}/{i}")
                                   for i in range(300)] + [(300, "http://news.other/story/5"), (301, "http://shop.other/buy/5"), (302, None)],
                                  "page_id long, url string")
    found = {r.page_id: r for r in urls.judge(pages, [("block", "bad/"), ("allow", "good/"), ("allow", "bad/buy/1")]).select("row.page_id", "rule", "verdict").collect()}
    assert found[1].verdict == "allow" and found[1].rule == "bad/buy/1"
    assert found[3].verdict == "block" and found[2].verdict == "allow"
    assert (found[300].rule, found[300].verdict, found[301].verdict) == (None, "allow", "block")


def test_secret_spans(spark):
    # Invented credentials, made up for this test.
    texts = [None, "", "é password = 'abcdefghijkl9' and token=short", "AKIA" + "A1" * 8 + " x " + "0123456789abcdef" * 2,
             "TOKEN: secret: abcdefghijklmnop", "-----BEGIN RSA PRIVATE KEY-----"]
    rows = secret_scan.find_secrets(documents(spark, texts)).select("row.doc_id", "spans").collect()
    assert len(rows) == len(texts)
    plain = [(0, re.compile(secret_scan.RULES[0].pattern), 2, 12), (1, re.compile("AKIA[A-Z0-9]+"), 0, 18), (2, re.compile("[0-9a-f]+"), 0, 16)]
    for r in rows:
        want = sorted((m.start(), o, m.end()) for o, p, g, n in plain for m in p.finditer(texts[r.doc_id] or "") if len(m[g]) >= n)
        assert [(s.start, s.order, s.end) for s in r.spans if s.order < 3] == want
    assert secret_scan.trigram_query(secret_scan.RULES[2]) == []


def test_language_of_unseen_text(spark):
    words = {"en": "the house was old and this garden with flowers", "de": "das haus war alt und dieser garten mit blumen"}
    docs = spark.createDataFrame([(i, w, lang) for lang, w in words.items() for i in range(5)] + [(9, None, "en"), (9, "x", None)],
                                 "doc_id long, text string, lang string")
    model = language.train(docs)
    asked = spark.createDataFrame([("the flower house",), ("alte gartenblumen",), ("12 !",), (None,)], "text string")
    assert [r.lang_pred for r in language.identify(asked, model).select("predicted.*").collect()] == ["en", "de", "und", "und"]


def test_token_pieces_and_packing(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "Don't stop 123 — naïve\u00a0café\u2028x e\u0301!"]
    pieces = packing.token_pieces(documents(spark, texts), path, 1, 50).cache()
    found = {i: b"".join(r.ids for r in sorted(pieces.collect(), key=lambda r: r.piece) if r.doc_id == i) for i in range(len(texts))}
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    packed = packing.pack(pieces.select("doc_id", "piece", "length"), 50).toPandas().sort_values(["sequence_id", "offset"])
    assert len(packed) == pieces.count() and packed.groupby("sequence_id").length.sum().max() <= 50
    ends = (packed.offset + packed.length).groupby(packed.sequence_id).shift(fill_value=0)
    assert (packed.offset == ends).all()


def test_packed_corpus_holds_token_ids(spark):
    docs = documents(spark, ODD)
    packed = corpus_pipeline.pack_sequences(spark, docs, "").select("doc_id", "piece", "ids", "length").collect()
    pieces = packing.token_pieces(docs, queries.tokenizer_file()).select("doc_id", "piece", "ids", "length").collect()
    assert sorted(packed) == sorted(pieces)


def test_packing_in_training_order_shuffles_token_ids_once(spark):
    docs = documents(spark, ODD)
    conf = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(conf)
    spark.conf.set(conf, "-1")
    try:
        packed = packing.pack(stored(packing.token_pieces(docs, queries.tokenizer_file(), position=packing.row_position(docs)), "pieces"))
        plan = packed._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set(conf, before)
    shuffled = [part for part in plan.split("\n\n") if ") Exchange" in part.split("\n")[0] and " ids#" in part]
    assert len(shuffled) == 1


def test_forgotten_chunks_are_tokenised_again(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 2)
    with open(queries.tokenizer_file(), encoding="utf-8") as f:
        encoder = packing.ChunkEncoder(f.read())
    for text in ("one two two, three", "four five", "one six", "two  seven\none", "", "three One"):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_source_mix_is_in_training_order(spark, sf001):
    first = [r.positions[0] if r.positions else 2.0 for r in queries.source_mix(spark, sf001).collect()]
    assert first == sorted(first) and len(set(first)) > 100


def test_fullest_bins():
    counts = {7: 3, 5: 4, 3: 4, 2: 1}
    bins = packing.fullest_bins(counts, 10)
    assert sum((Counter({n: k * times for n, k in taken.items()}) for taken, times in bins), Counter()) == counts
    assert [sum(n * k for n, k in taken.items()) for taken, _ in bins][0] == 10


def test_licence_families(spark):
    texts = [f"{PROSE} {i}\nReleased under the MIT License." if i < 2 else f"{PROSE} number {i}" for i in range(60)] + [None, ""]
    found = licenses.find_licenses(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.paragraph_no, r.family) for r in found) == [(0, 1, "mit"), (1, 1, "mit")]


def test_wrapped_licence_notices(spark):
    headers = {
        "gpl": "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by",
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files, to deal",
        "apache-2.0": "// Licensed under the Apache License, Version 2.0 (the \"License\");\n// you may not use this file except in compliance with the License.",
    }
    texts = [f"{PROSE} {i}\n\n{h}\n\n{PROSE}" for i in range(10) for h in headers.values()] + [f"{PROSE} number {i}" for i in range(40)]
    found = licenses.find_licenses(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.paragraph_no, r.family) for r in found) == [(i, 2, list(headers)[i % 4]) for i in range(40)]


def test_all_ordinary_text_teaches_the_licence_model(spark):
    # Made-up sentences; more of them than any sample of documents would take.
    docs = spark.range(4000).select("id", F.format_string("Harbour %d gave its boats a licence for the summer.", "id").alias("text"))
    probabilities = []
    for first_id in (0, 1_000_000):
        model, _, _ = licenses.train(docs.select((F.col("id") + first_id).alias("doc_id"), "text"))
        probabilities.append(model.interceptVector.toArray())
    assert probabilities[0] == pytest.approx(probabilities[1], abs=1e-4)


def test_licence_families_and_ordinary_licences(spark):
    notices = {  # wordings that the templates don't hold in full
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published": "lgpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published": "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published": "gpl",
        "All texts are licensed under CC BY-SA 4.0.": "cc-by-sa",
        "All texts are licensed under CC BY-NC-SA 4.0.": "unknown",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    }
    ordinary = ["Her fishing licence was renewed for another year.", "A sentence on a driver's licence and its photograph.",
                "The town gave the market a licence in spring."]
    texts = [*notices, *ordinary] + [f"{PROSE} number {i}" for i in range(60)]
    found = {r.doc_id: r.family for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert found == dict(enumerate(notices.values()))


def test_mix_meets_targets(spark):
    docs = documents(spark, ["w " * (i % 17) for i in range(900)] + [None])
    schedule = mixing.cycled_schedule(docs, ((4.0, 2.0), (0.5, 1.5), (2.0, 2.0)))
    plan = mixing.plan_mix(docs, F.size(words_of(F.col("text"))), schedule).select("row.source", "size", "source_size", "target", "copies", "positions").toPandas()
    plan["taken"] = plan["size"] * plan["copies"]
    sums = plan.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), most=("source_size", "first"))
    assert (abs(sums.taken - sums.target) <= 17).all() and (sums.target <= 2 * sums.most).all()
    assert abs(sums.target.sum() - 1.5 * sums.most.sum()) < 1e-6
    assert plan.positions.explode().dropna().between(0, 1).all()
    assert mixing.mix(docs.where("false"), F.lit(1), schedule).columns == docs.columns


@pytest.mark.parametrize("rows, queries", [(16_384, 256), (30, 3)])
def test_exact_top_k(spark, monkeypatch, rows, queries):
    monkeypatch.setattr(topk, "BLOCK_ROWS", rows)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", queries)
    random = np.random.default_rng(3)
    values = random.normal(size=(200, 6)).round(1)
    values[50:60] = values[0]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(200, None), (201, [None] * 6), (202, [float("nan")] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", topk.quantised(F.col("v"), 256).alias("vector"))
    found = topk.search(vectors, vectors.where("vec_id % 20 = 0"), 5).toPandas().sort_values(["query_id", "rank"])
    whole = np.floor(values * 256).astype(int)
    for query in range(0, 200, 20):
        scores = whole @ whole[query]
        want = [i for i in np.lexsort((np.arange(200), -scores)) if i != query][:5]
        assert found[found.query_id == query].vec_id.tolist() == want


def test_repeated_lines(spark):
    line = "a line that is long enough to be compared with others"
    texts = [line, f"new\n{line}", line.replace("long", "lang") + "!", line.replace("compared", "contrasted"), None, "short", "short", " \n\n "]
    found = line_dedup.repeated_lines(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.line_no, r.first_doc_id) for r in found) == [(1, 1, 0), (2, 0, 0), (6, 0, 5)]
    kept = line_dedup.drop_repeated_lines(documents(spark, texts))
    assert {r.doc_id: r.text for r in kept.collect()} == {0: line, 1: "new", 3: texts[3], 4: None, 5: "short", 6: "short", 7: " \n\n "}


def test_chained_lines_repeat_only_close_ones(spark):
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    numbers = [f"{i:04d}" for i in range(0, 9999, 23)]
    want, kept = {}, []
    for i, number in enumerate(numbers):
        near = [k for k in kept if edits(numbers[k], number) <= 2]
        if near:
            want[i] = near[0]
        else:
            kept.append(i)
    found = line_dedup.repeated_lines(documents(spark, [f"reading {n} of the sensor in the northern hall" for n in numbers])).collect()
    assert len(kept) > 20 and {r.doc_id: r.first_doc_id for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("seed", [1])
def test_near_duplicates(spark, seed):
    random = np.random.default_rng(seed)
    base = [random.choice(list("abcdefghijklmnop"), 60).tolist() for _ in range(4)]
    texts = [None, "", "one two", "ONE two"]
    for words in base:
        for _ in range(12):
            copy = list(words)
            for at in random.integers(0, 60, random.integers(0, 4)):
                copy[at] = "zz" + str(at)
            texts.append(" ".join(copy))
    sets = [{tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if (w := (t or "").lower().split()) else set() for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = min(label[i], label[j])
    found = jaccard.near_duplicates(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [(i, len(sets[i]), label[i]) for i in range(len(texts))]


def test_dedup_with_null_and_repeated_ids(spark):
    other = "seventeen grey herons waited beside the frozen canal until the last barge had gone"
    texts = [(None, PROSE), (7, PROSE), (None, other), (3, "some words of its own that no other row has"), (3, "x\n" + other),
             (5, "these are the same words"), (5, "these are the same words"), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = jaccard.keep_firsts(docs.where("text is null or text not like 'x%'")).collect()
    assert Counter(map(tuple, found)) == Counter([(7, PROSE), (None, other), texts[3], texts[5], (None, None)])
    cut = line_dedup.drop_repeated_lines(docs).collect()
    assert Counter(map(tuple, cut)) == Counter([(7, PROSE), texts[3], texts[4], texts[5], texts[6], (None, None)])


def test_early_sequences_hold_early_documents(spark):
    tokenizer_file = queries.tokenizer_file()
    sizes = np.random.default_rng(3).integers(1, 400, 3_000)
    docs = spark.createDataFrame([(i, "word " * int(n)) for i, n in enumerate(sizes)], "doc_id long, text string")
    written = stored(docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id"), "ordered-docs")
    for given in (docs, written):
        pieces = stored(packing.token_pieces(given, tokenizer_file, max_tokens=512, position=packing.row_position(given)), "pieces")
        placed = packing.pack(pieces, 512).toPandas()
        means = placed.groupby("sequence_id")["doc_id"].mean()
        assert np.corrcoef(means, np.arange(len(means)))[0, 1] > 0.95
        assert placed.groupby("sequence_id")["length"].sum().max() <= 512


def test_work_tables_are_deleted_once_settled(spark):
    made = []

    def compute():
        made.append(stored(spark.range(3), "work"))
        return made[0].where("id > 0")

    result = settled(compute, "result")
    assert result.count() == 2
    assert not os.path.exists(made[0].inputFiles()[0].removeprefix("file://"))


def test_a_step_deletes_what_earlier_steps_left_behind(spark):
    first = step(spark.range(1), lambda: stored(spark.range(3), "first"))
    folder = os.path.dirname(first.inputFiles()[0].removeprefix("file://"))
    second = step(first, lambda: first.where("id > 0"))
    assert second.count() == 2
    step(spark.range(1), lambda: spark.range(1))
    assert not os.path.exists(folder)


def test_items_with_many_common_keys_leave_the_join_about_once(spark):
    rng = np.random.default_rng(5)
    keys = {i: set(rng.choice(60, 45, replace=False).tolist()) for i in range(20)} | {20: {1}, 21: {1, 99}, 22: {99}}
    rows = [(i, k, i, 0) for i, own in keys.items() for k in own]
    members = with_earlier_keys(spark.createDataFrame(rows, "id long, key long, component long, sign long"))
    met = [tuple(r) for r in open_pairs(members, lambda x, y: x == y).collect()]
    assert set(met) == {(a, b) for a in keys for b in keys if a > b and keys[a] & keys[b]}
    assert len(met) < 1.1 * len(set(met))


def test_text_without_letters_has_no_language(spark):
    docs = spark.createDataFrame([(i, f"{w} {w}", lang) for i, (w, lang) in enumerate([("und", "de"), ("the", "en"), ("für", "de")] * 5)],
                                 "doc_id long, text string, lang string")
    counts = language.train(docs)
    odd = spark.createDataFrame([(1, "½ ² 12"), (2, None), (3, "für"), (4, "the")], "doc_id long, text string")
    got = {r.doc_id: r.predicted.lang_pred for r in language.identify(odd, counts).collect()}
    assert got == {1: "und", 2: "und", 3: "de", 4: "en"}
    assert language.LETTERS.findall("für x²") == ["für", "x"]
