"""Main text, quality classifier and rules, shards and licences on small made-up rows."""

import collections
import math
import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.llm import quality_model, quality_rules
from larder.llm.licenses import LEAST_COSINE, TEMPLATES, TITLES, Matcher, scan_licenses
from larder.llm.main_text import Extractor, Page, consistent, extract_main_text
from larder.llm.sample_pages import MARK, _Writer
from larder.llm.queries import shard_documents
from larder.llm.sharding import assign_shards, build_directory, write_shards


def _prose(r, words):
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8))) for _ in range(words)) + "."


# Main text


@pytest.fixture(scope="module")
def extractor():
    return Extractor.learn()


def test_main_text_of_unseen_layouts(extractor):
    right = 0
    for seed in range(50_000, 50_200):  # the trees learn from other seeds
        html = _Writer(seed).page()
        page = Page(html)
        main = [MARK in names for names in page.names]
        want = " ".join("".join([text for node, text, _ in page.pieces if main[node] or text == " "]).split())
        right += extractor.texts([html.replace(MARK, "")]) == [want]
    assert right >= 194


def test_main_text_of_pages(spark):
    pages = {
        1: ("<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<p>th<b>re</b>e</article><footer>&copy; x</footer>", "A & B One two three"),
        2: (None, ""),
        3: ("", ""),
        4: ("<script>var t = '<p>no</p>';</script><p>yes &eacute;</p>", "yes é"),
        5: ("just text", "just text"),
        6: ("<div class=post><p>" + "long words " * 50_000 + "</div>", ("long words " * 50_000).strip()),
        7: ("<p>" + "<div>" * 3000 + "deep", "deep"),
        8: ("<p>a<![foo[x]]>b<!--> c", "ab c"),
        9: ("<p>a</p><![ x", "a"),
        10: ("<p>a</p><!-- never closed <p>b</p>", "a"),
        11: ("<p>a</p><p class=\"x>b</p>", "a b"),
        12: ("<p>a</p><?php echo 1", "a"),
    }
    rows = spark.createDataFrame([(i, "u", h, 9) for i, (h, _) in pages.items()], "page_id long, url string, html string, text int")
    got = extract_main_text(rows)
    assert {r.page_id: r.text for r in got.collect()} == {i: text for i, (_, text) in pages.items()}
    assert extract_main_text(rows.limit(0)).count() == 0


@given(st.lists(st.one_of(st.sampled_from("<! <!-- --> --!> <![ <![CDATA[ ]]> <? </ < > & &# &#x; &amp <p <p> </p> <a href=\" ' = / <script> </script> <table> <td>".split()), st.text(max_size=5))))
@settings(max_examples=400, deadline=None)
def test_no_markup_breaks_a_page(parts):
    page = Page("".join(parts))
    assert len(page.tags) == len(page.parents) == len(page.names)
    page.text(np.ones(len(page.tags), bool))


@pytest.mark.parametrize("own", ["<header><h1>Title</h1></header>", "<header class=entry-header><h1>Title</h1></header>", "<h1>Title</h1>"])
@pytest.mark.parametrize("tag", ["article", "main"])
def test_an_article_keeps_the_title_in_its_own_header(extractor, own, tag):
    prose = "One two three four, five six. Seven eight nine ten. " * 5
    page = f"<body><header><h1>Site</h1></header><{tag}>{own}<p>{prose}</p><p>{prose}</p></{tag}><footer>End</footer>"
    assert extractor.texts([page]) == [f"Title {prose}{prose}".strip()]


@pytest.mark.parametrize(
    "start",
    [
        "<html><head><title>T</title><style>p {}</style><body>",
        "<head><meta charset=utf-8><title>T</title>",
        "<head><title>T</title><noscript><img src=x></noscript><script>1</script><body class=home>",
        "<head><head><title>T</title>",
    ],
)
def test_main_text_behind_a_head_without_end_tag(extractor, start):
    article = "<article><h1>One</h1><p>two three</p></article><footer>&copy; x</footer>"
    assert extractor.texts([start + article]) == ["One two three"]
    assert extractor.texts([start + "just text"]) == ["just text"]


def test_all_words_of_long_attributes_are_read():
    utilities = " ".join(f"mt-{i} px-{i}" for i in range(100))
    assert "sidebar" in Page(f'<div class="{utilities} sidebar">x</div>').names[1]


def test_choice_of_nodes_is_the_best_consistent_one():
    r = np.random.default_rng(4)
    for _ in range(60):
        n = int(r.integers(2, 9))
        parents = [-1, *[int(r.integers(0, i)) for i in range(1, n)]]
        scores = r.normal(size=n)
        value = lambda kept: sum(s if k else -s for s, k in zip(scores, kept))
        allowed = [k for m in range(2**n) if all((k := [m >> i & 1 for i in range(n)])[parents[i]] or not k[i] for i in range(1, n)) and k[0]]
        assert np.isclose(value(consistent(parents, scores)), max(map(value, allowed)))


# Quality classifier


def test_classifier_tells_held_out_junk_from_prose(spark):
    r = random.Random(1)
    rows = []
    for i in range(1500):
        good = r.random() < 0.7
        text = _prose(r, r.randint(15, 60)) if good else " ".join(w + r.choice(["%%%", "!!"]) for w in _prose(r, 30).split())
        rows.append((i, text, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.fit(docs.drop("quality"), docs.select("doc_id", "quality"))
    scored = quality_model.score(docs, model).withColumn("held_out", quality_model.held_out("doc_id")).collect()
    assert all(x.held_out == (zlib.crc32(str(x.doc_id).encode()) % 3 == 1) for x in scored)
    unseen = [x for x in scored if x.held_out]
    assert np.mean([(x.score >= 0.5) == x.quality for x in unseen]) > 0.98


def test_classifier_never_sees_held_out_labels(spark):
    docs = spark.createDataFrame([(i, f"word{i % 7} and more") for i in range(300)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    turned = labels.withColumn("quality", F.when(quality_model.held_out("doc_id"), 1 - F.col("quality")).otherwise(F.col("quality")))
    one, other = quality_model.fit(docs, labels), quality_model.fit(docs, turned)
    assert one.bias == other.bias and (one.weights == other.weights).all()


def test_classifier_on_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "", 2), (2, "x" * 300_000, 3)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (2, 1), (None, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scores = [x.score for x in quality_model.score(docs, quality_model.fit(docs, known)).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert quality_model.score(docs.limit(0), quality_model.fit(docs, labels)).count() == 0


# Quality rules


def _counts(text):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = collections.Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    counts = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))
    return (*counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])


def test_rule_counts_equal_plain_python(spark):
    r = random.Random(9)
    texts = [None, "", " \n\t", "a b", "x\x0by\x0cz", "é #*$%&|<>", "same line\nsame line\nsame line ", "w " * 5000, "long" * 50_000]
    texts += ["".join(r.choice(["a", "b", "c", " ", " ", "\n", "|"]) for _ in range(r.randint(1, 400))) for _ in range(300)]
    texts += [" ".join(r.choice("abcdefghijkl") for _ in range(9)) * 3 for _ in range(20)]
    docs = spark.createDataFrame([(i, t, None, "s", "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_words string")
    got = quality_rules.judge(quality_rules.measure(docs)).collect()
    names = [*quality_rules.COUNTS, "base_failed"]
    assert {x.doc_id: tuple(x[n] for n in names) for x in got} == {i: _counts(t) for i, t in enumerate(texts)}
    assert not any(x.kept and x.base_failed for x in got)
    assert quality_rules.judge(quality_rules.measure(docs.limit(0))).count() == 0


def test_rule_limits_follow_the_source(spark):
    r = random.Random(2)
    tables = [" ".join(w + " |" for w in _prose(r, 40).split()) for _ in range(400)]  # usual for this source
    news = [_prose(r, 60) for _ in range(400)]
    rows = [("tables", t) for t in tables] + [("news", t) for t in [*news, tables[0]]]
    docs = spark.createDataFrame([(i, t, "en", s) for i, (s, t) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    dropped = [x.doc_id for x in quality_rules.judge(quality_rules.measure(docs)).where("not kept").collect()]
    assert dropped == [800]


def test_verdicts_equal_limits_from_exact_quantiles(spark):
    r = random.Random(12)
    sizes = {("en", "a"): 300, ("en", "b"): 25, ("en", None): 1, (None, "a"): 60, ("de", "a"): 12}
    rows = []
    for (lang, source), n in sizes.items():
        for _ in range(n):  # made-up words, some with signs between them, repeated lines or capitals
            signs, capitals = r.choice([0] * 8 + [0.3, 0.9]), r.choice([0] * 8 + [0.6])
            words = [w.upper() if r.random() < capitals else w + "#" * (r.random() < signs) for w in _prose(r, r.randint(15, 60)).split()]
            lines = [" ".join(words[i : i + 6]) for i in range(0, len(words), 6)]
            rows.append((len(rows), "\n".join(lines + r.choice([[]] * 8 + [["same"] * 9])), lang, source))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    shares = {name: F.expr(share).alias(name) for name, (share, _) in quality_rules.SHARES.items()}
    measured = quality_rules.measure(docs)
    passed = measured.where("n_words >= 20 and 100 * n_repeat_words <= 30 * n_words").select("doc_id", "lang", "source", *shares.values()).collect()

    def limit(group, name):
        values, least = sorted(x[name] for x in group), quality_rules.SHARES[name][1]
        middle, upper = (values[math.ceil(rank * len(values)) - 1] for rank in (0.5, quality_rules.UPPER_RANK))
        return middle + max(quality_rules.SPREADS * (upper - middle), least)

    def blended(groups, name):
        own, *wider = groups
        share = len(own) / (len(own) + quality_rules.PRIOR) if wider else 1
        return share * limit(own, name) + (1 - share) * (blended(wider, name) if wider else 0)

    kept = set()
    for x in passed:
        wide = [y for y in passed if y.lang == x.lang]
        groups = [[y for y in wide if y.source == x.source], wide, passed]
        if all(x[name] <= blended(groups, name) for name in shares):
            kept.add(x.doc_id)
    assert {x.doc_id for x in quality_rules.judge(measured).where("kept").collect()} == kept
    assert 0 < len(kept) < len(passed)


# Shards


def test_shards_fit_and_split_no_more_than_needed(spark, tmp_path):
    r = random.Random(6)
    rows = [(i if i % 50 else None, "é" * r.randint(0, 400)) for i in range(3000)] + [(9, None), (9, "x" * 30_000)]
    docs = spark.createDataFrame([(*row, "own") for row in rows], "doc_id long, text string, shard string")
    limit = 20_000
    directory = build_directory(docs, limit)
    got = assign_shards(docs, directory).select("doc_id", "text", "shard", "shard_bytes").collect()
    assert sorted(((x.doc_id, x.text) for x in got), key=str) == sorted(rows, key=str)
    sizes, rows_in = collections.Counter(), collections.Counter()
    for x in got:
        sizes[x.shard] += len((x.text or "").encode())
        rows_in[x.shard] += 1
    assert all(x.shard_bytes == sizes[x.shard] for x in got)
    assert all(size <= limit or rows_in[shard] == 1 for shard, size in sizes.items())
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert all(sum(n for s, n in sizes.items() if s.startswith(shard[:-1])) > limit for shard in names)
    write_shards(docs.drop("shard"), directory, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).groupBy("shard").count().count() == len(names)


def test_shards_of_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a")], "doc_id long, text string")
    assert [x.shard for x in assign_shards(docs, build_directory(docs, 100)).collect()] == ["b", "b"]
    assert len({x.shard for x in assign_shards(docs, build_directory(docs, 1)).collect()}) == 1  # equal rows stay together
    assert assign_shards(docs.limit(0), build_directory(docs.limit(0), 100)).count() == 0


def test_documents_are_written_to_their_shards(spark, tmp_path):
    docs = spark.createDataFrame([(1, "é", "fr"), (2, None, "en"), (3, "abc", None)], "doc_id long, text string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = shard_documents(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == [(1, 2, "b", 5), (2, None, "b", 5), (3, 3, "b", 5)]
    files = got.inputFiles()
    assert files and all("/shard=b/" in f for f in files)
    assert sorted(map(tuple, spark.read.parquet(*files).collect())) == sorted(map(tuple, docs.collect()))


# Licences


def test_licenses_of_files_and_folders(spark):
    files = {
        "a/LICENSE": "Released under the MIT License.",
        "a/b/code.py": "x = 1",
        "a/b/COPYING.txt": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
        "a/b/c/deep.py": None,
        "a/own.py": "# Licensed under the Apache License, Version 2.0.\n" + "code and more code\n" * 5000,
        "a/bc.py": "",
        "z/none.py": "He came mit the license of a poet, and the rights of none.",
        "top.py": "Mit. Und so.",
    }
    rows = [(p, t, 1) for p, t in files.items()] + [(None, "All rights reserved.", 1), (None, "nothing", 1), ("a/bc.py", "", 1)]
    got = scan_licenses(spark.createDataFrame(rows, "path string, text string, licenses int")).collect()
    found = {r.path: (r.licenses, r.basis, r.folder) for r in got if r.path}
    assert found == {
        "a/LICENSE": (["MIT"], "own", None),
        "a/b/code.py": (["GPL-3.0"], "folder", "a/b/"),
        "a/b/COPYING.txt": (["GPL-3.0"], "own", None),
        "a/b/c/deep.py": (["GPL-3.0"], "folder", "a/b/"),
        "a/own.py": (["Apache-2.0"], "own", None),
        "a/bc.py": (["MIT"], "folder", "a/"),
        "z/none.py": ([], "none", None),
        "top.py": ([], "none", None),
    }
    assert len(got) == len(rows) and sorted(r.basis for r in got if r.path is None) == ["none", "own"]


def test_nearest_license_file_decides_even_if_unknown(spark):
    files = {
        "LICENSE": "Released under the MIT License.",
        "a/LICENSE": "You may use this on Sundays.",
        "a/b/code.py": "x = 1",
        "c/COPYING": None,
        "c/code.py": "x = 1",
        "d/license.py": "def license(): pass",
        "d/NOTICE": "Thanks to all who helped.",
        "d/code.py": "x = 1",
    }
    got = scan_licenses(spark.createDataFrame(list(files.items()), "path string, text string")).collect()
    unknown = ["LicenseRef-Unknown"]
    assert {r.path: (r.licenses, r.folder) for r in got} == {
        "LICENSE": (["MIT"], None),
        "a/LICENSE": (unknown, None),
        "a/b/code.py": (unknown, "a/"),
        "c/COPYING": (unknown, None),
        "c/code.py": (unknown, "c/"),
        "d/license.py": (["MIT"], ""),
        "d/NOTICE": (["MIT"], ""),
        "d/code.py": (["MIT"], ""),
    }


def test_licenses_with_like_words_are_told_apart():
    gnu = "This {} is free software: you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by\nthe Free Software Foundation, either version {} of the License, or\n(at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n"
    names = "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission.\n"
    fee = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted"
    texts = {
        gnu.format("program", "", "3"): ["GPL-3.0"],
        gnu.format("program", "Affero ", "3"): ["AGPL-3.0"],
        gnu.format("library", "Lesser ", "3"): ["LGPL-3.0"],
        gnu.format("library", "Lesser ", "2.1"): ["LGPL-2.1"],
        bsd: ["BSD-2-Clause"],
        bsd + names: ["BSD-3-Clause"],
        bsd + names + bsd: ["BSD-2-Clause", "BSD-3-Clause"],
        fee + ".": ["0BSD"],
        fee + ", provided that the above\ncopyright notice and this permission notice appear in all copies.": ["ISC"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    }
    matcher = Matcher(TEMPLATES, LEAST_COSINE)
    assert {text: matcher.licenses(text) for text in texts} == texts
    assert all(matcher.licenses(notice) == [name] for name, notices in TEMPLATES.items() for notice in notices)


@pytest.mark.parametrize("name", TITLES)
def test_the_title_of_a_full_licence_decides(name):
    matcher = Matcher(TEMPLATES, LEAST_COSINE, TITLES)
    others = "\n\n".join(texts[-1] for texts in TEMPLATES.values())  # full texts name other licences
    (title,) = TITLES[name]
    assert matcher.licenses(f"\n   {title.upper()}\n\n{others}") == [name]
    if " Version " in title:
        assert matcher.licenses(f"  {title.replace(' Version', chr(10) + '  Version')}\n  -----\n\n{others}") == [name]


def test_reserved_rights_count_only_alone():
    matcher = Matcher(TEMPLATES, LEAST_COSINE, TITLES)
    assert matcher.licenses("Copyright Ann.\nAll rights reserved.") == ["LicenseRef-Reserved"]
    assert matcher.licenses("All rights reserved.\nReleased under the MIT License.") == ["MIT"]


def test_inherited_licences_equal_walking_up_the_folders(spark):
    r = random.Random(21)
    notices = {"MIT": "Released under the MIT License", "Apache-2.0": "Licensed under the Apache License, Version 2.0", "LicenseRef-Unknown": "ask Ann"}
    folders = [""] + ["/".join(r.choice("ab") for _ in range(r.randint(1, 5))) + "/" for _ in range(60)]
    held = {f: r.choice(list(notices)) for f in set(folders) if r.random() < 0.3}
    rows = [(f"{f}LICENSE", notices[name]) for f, name in held.items()] + [(f"{f}{i}.txt", "plain words") for i, f in enumerate(folders)]

    def walk(folder):
        while folder not in held and folder:
            folder = folder[: folder[:-1].rfind("/") + 1]
        return ([held[folder]], folder) if folder in held else ([], None)

    got = scan_licenses(spark.createDataFrame(rows, "path string, text string"))
    found = {x.path: (x.licenses, x.folder) for x in got.collect() if x.path.endswith(".txt")}
    assert found == {f"{f}{i}.txt": walk(f) for i, f in enumerate(folders)}
