"""Windows, packing, search, archive and licence rules on small invented rows; models on held-out documents."""

import gzip
import uuid
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.llm import decontaminate, language, licenses, neighbours, packing, quality, toxicity, warc
from vitrine.session import shared_root


def test_windows_of_benchmark_items(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, "Zero ONE, two three four five six seven eight nine ten"), (2, "one two three"), (3, None), (4, "a Short-item here"), (5, "")]
    docs = spark.createDataFrame(docs, "doc_id LONG, text STRING").withColumn("items", F.lit("clash"))
    items = spark.createDataFrame([(7, item), (8, "short item"), (9, None), (None, "zero")], "item_id LONG, text STRING")
    for pass_bytes in (1 << 20, 20):
        got = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in decontaminate.overlaps(docs, items, pass_bytes=pass_bytes).collect()}
        assert got == {1: (11, 10, ["7"]), 2: (3, 0, []), 3: (0, 0, []), 4: (4, 2, ["8"]), 5: (0, 0, [])}
    assert {r.doc_id for r in decontaminate.without_overlap(docs, items).collect()} == {2, 3, 5}


def test_packing_keeps_every_text_and_parts_sources(spark):
    docs = [(i, " ".join(["word"] * (i * 7 % 40)), f"s{i % 3}" if i % 5 else None) for i in range(60)] + [(60, None, "s1"), (61, "", None)]
    rows = packing.pack(spark.createDataFrame(docs, "doc_id LONG, text STRING, source STRING"), capacity=16).collect()
    texts = {}
    for r in sorted(rows, key=lambda r: r.piece):
        texts[r.doc_id] = texts.get(r.doc_id, "") + r.text
    assert texts == {i: t or "" for i, t, _ in docs}
    source, bins = {i: s for i, _, s in docs}, {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append(r)
    for held in bins.values():
        named = [source[r.doc_id] for r in held if source[r.doc_id]]
        assert sum(r.n_words for r in held) <= 16 and len(named) == len(set(named))


def test_best_fit_takes_the_tightest_compatible_bin():
    assert packing.best_fit([6, 5, 4, 3], ["a", "b", "a", "c"], [None] * 4, 10) == [0, 1, 1, 0]


def test_search_matches_all_pairs_on_few_vectors(spark):
    rows = [(i, [float(i % 7), 1.0, float(i % 3)]) for i in range(1, 60)] + [(60, None), (61, [0.0, 0.0, 0.0]), (62, [float("nan"), 1.0, 1.0])]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<FLOAT>"), F.col("vec_id") % 20 == 0, 5, candidates=1.0)
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    good = dict(rows[:59])
    for q in (20, 40):
        best = sorted((-dot(v, good[q]), i) for i, v in good.items() if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in got.where(F.col("query_id") == q).orderBy("rank").collect()] == best
    assert got.select("query_id").distinct().count() == 2


def test_few_vectors_still_fill_the_answer(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.standard_normal(length).tolist()) for i, length in enumerate([32] * 24 + [16] * 12)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<FLOAT>"), F.lit(True), 20)
    found = {r.query_id: r["count"] for r in got.groupBy("query_id").count().collect()}
    assert found == {i: 20 if i < 24 else 11 for i in range(36)}


def test_archive_round_trip(spark):
    pages = [(1, "http://a\r\nx", "<p>é\r\n\r\n</p>"), (2, None, "<p>é\r\n\r\n</p>"), (3, "u", None), (4, "u", "other")]
    records = warc.page_records(spark.createDataFrame(pages, "page_id LONG, url STRING, html STRING"))
    folder = f"{shared_root(spark)}/{uuid.uuid4().hex}"
    warc.write_archive(records, folder)
    plain = lambda df: sorted((r.record_id, r.header, bytes(r.payload)) for r in df.collect())
    assert plain(warc.read_archive(spark, folder)) == plain(records)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    warc.write_warc(records.coalesce(1), f"{folder}/files")
    data = b"".join(gzip.decompress(p.read_bytes()) for p in Path(folder.removeprefix("file:")).glob("files/*.gz"))
    assert data.count(b"WARC/1.1\r\n") == 4 and data.count("é".encode()) == 1


def test_licence_rules_give_way_to_wider_ones(spark):
    text = "The Apache License, Version 2.0 and GNU Lesser General Public License v2.1; mit-LICENSE"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "submit license")], "doc_id LONG, text STRING")
    one, two, three = sorted(licenses.detect(docs).collect(), key=lambda r: r.doc_id)
    assert (one.n_base, one.first_word, one.last_word, one.base_labels) == (3, 1, 14, "apache,gpl,mit")
    assert [text[d.start : d.start + d.size] for d in one.detections][:1] == ["Apache License, Version 2.0"]
    assert "lgpl" in one.labels.split(",")
    assert (two.n_words, two.labels, two.score) == (0, "", 0.0) and three.n_base == 0


def found_labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    return [r.labels for r in sorted(licenses.detect(docs).collect(), key=lambda r: r.doc_id)]


def test_licence_names_without_the_word_licence(spark):
    expected = {
        "Released under GPLv3": "gpl", "Apache 2.0": "apache", "MPL-2.0": "mpl", "CC0 1.0": "cc0", "GPL-3.0": "gpl", "LGPL-3.0": "lgpl",
        "AGPL-3.0": "agpl", "the Expat License": "mit", "X11 license": "mit", "CC BY-SA 4.0": "cc-by-sa", "CC BY 4.0": "cc-by",
        "runs on Python 2.0 and PHP 3.0": "", "a text about success": "",
    }
    assert dict(zip(expected, found_labels(spark, expected))) == expected


def test_licence_texts_without_a_name(spark):
    expected = {
        "Redistribution and use in source and binary forms, with or without\n * modification, are permitted": "bsd",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Permission is hereby granted, free of charge, to any person or organization\n# obtaining a copy of the software and accompanying documentation": "boost",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "The Software shall be used for Good, not Evil.": "json",
    }
    assert dict(zip(expected, found_labels(spark, expected))) == expected
    sentences = [sentence for _, sentence in licenses.SENTENCES]
    for (label, _), labels in zip(licenses.SENTENCES, found_labels(spark, sentences)):
        assert label in labels.split(",")


def test_spdx_tags_give_the_licences_they_name(spark):
    expected = {
        "// SPDX-License-Identifier: Apache-2.0": "apache", "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier:GPL-2.0-or-later": "gpl",
        "SPDX-License-Identifier: (MIT OR BSD-3-Clause) AND ISC": "bsd,isc,mit", "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by-sa",
        "SPDX-License-Identifier: LicenseRef-Own": "spdx", "SPDX-License-Identifier: MITRE": "spdx", "SPDX-License-Identifier: CC-BY-NC-4.0": "cc-by-nc",
    }
    assert dict(zip(expected, found_labels(spark, expected))) == expected


@pytest.mark.parametrize(
    "job,label,least", [(quality.quality_scores, "quality", 0.97), (toxicity.toxicity_scores, "toxic", 0.85), (language.document_languages, None, 0.97)]
)
def test_models_on_held_out_documents(spark, sf001, job, label, least):
    scored = job(spark, sf001)
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    truth = spark.read.parquet(f"{data_dir('sf0.01')}/{'labels' if label else 'documents'}.parquet")
    right = F.col(label) == F.col("predicted") if label else F.col("lang") == F.col("lang_pred")
    assert scored.where("held_out").join(truth, "doc_id").agg(F.avg(right.cast("int"))).first()[0] >= least


def test_toxic_words_in_disguise_and_exceptions():
    lexicon = toxicity.Lexicon({" idiot ": 3.0, " trash ": 3.0}, (2.0, 0.0, 0.0, -1.0))
    assert lexicon.score("you id1ot") > 0.5 and lexicon.score("an іdi0t") > 0.5
    assert lexicon.score("the trash can") < 0.5 and lexicon.score(None) < 0.5


def test_built_in_words_at_any_place_and_with_endings():
    lexicon = toxicity.Lexicon(toxicity.built_in(), (2.0, 0.0, 0.0, -1.0))
    # Made-up insults.
    for text in ("1diot", "5tupid", "you 5cum", "7rash!", "what idiots", "morons", "idiot$", "foolish_1diots"):
        assert lexicon.score(text) > 0.5, text
    for text in ("the class clowns", "two trash cans", "in 1500 or 7 of 10"):
        assert lexicon.score(text) < 0.5, text
    assert toxicity.fold("In 1984, $100 @ 5") == " in 1984 100 5 "


def test_models_without_labels(spark):
    none = spark.createDataFrame([], "text BINARY, label INT")
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id LONG, text STRING")
    assert {r.score for r in quality.score(docs, quality.fit(none)).collect()} == {0.5}
    assert {r.score for r in toxicity.score(docs, toxicity.fit(none)).collect()} == {0.5}
    assert {r.lang_pred for r in language.predict(docs, None).collect()} == {"und"}


def test_spdx_expressions_of_any_length(spark):
    names = ["Foo-1.0"] * 300 + ["MIT", "Apache-2.0 WITH LLVM-exception", "(GPL-2.0-only", "ISC)", "DocumentRef-a:LicenseRef-b"]
    long = "// SPDX-License-Identifier: " + " OR ".join(names) + " and MPL-2.0-like words"
    assert found_labels(spark, [long, "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 */ OR not"]) == ["apache,gpl,isc,mit,mpl,spdx", "gpl"]


def test_long_texts_full_of_hits_take_seconds(spark):
    from time import perf_counter

    found_labels(spark, ["MIT License"])
    lexicon = toxicity.Lexicon(toxicity.built_in(), (2.0, 0.0, 0.0, -1.0))
    took = []
    for text in ("MIT License ", "SPDX-License-Identifier: MIT OR Apache-2.0\n"):
        start = perf_counter()
        docs = spark.createDataFrame([(1, text * ((1 << 20) // len(text)))], "doc_id LONG, text STRING")
        row = licenses.detect(docs).select("labels", F.size("detections").alias("n")).first()
        assert row.n >= (1 << 20) // len(text)
        took.append(perf_counter() - start)
    start = perf_counter()
    assert lexicon.score("trash can " * 100_000) < 0.5 < lexicon.score("trash can " * 100_000 + "you idiots " * 1000)
    took.append(perf_counter() - start)
    assert max(took) < 30, took


def test_windows_take_little_more_than_their_text():
    import pickle

    draw = np.random.default_rng(2)
    text = lambda: " ".join(f"w{i}" for i in draw.integers(10**6, size=200)).encode()
    items = [(str(i), text()) for i in range(700)]
    size = sum(len(t) for _, t in items)
    windows = decontaminate.Windows(items, 10)
    assert len(pickle.dumps(windows)) < 8 * size
    assert decontaminate.find(np.frombuffer(b"x " + items[5][1][:300], dtype=np.uint8), windows)[1] == {"5"}
