"""Licence notices and their inheritance along made-up paths."""

import textwrap

from cerebra.llm import licenses


def test_nearest_licence_file_counts(spark):
    prose = "The river runs past the old mill under the bridge. " * 5
    files = [
        (1, "a/LICENSE", "Licensed under the Apache License, Version 2.0."),
        (2, "a/b/c/main.txt", prose),
        (3, "a/b/LICENSE", "This work is licensed under the GNU General Public License, version 3."),
        (4, "a/x/main.txt", prose),
        (5, "a/b/own.txt", "Licensed under CC BY-NC 4.0.\n" + prose),
        (6, "ab/main.txt", prose),
        (7, "a/b/c/d/e.txt", None),
        (8, None, prose),
        (9, "top.txt", ""),
        (9, "top.txt", ""),
    ]
    got = sorted((r.id, r.license, r.inherited_from) for r in licenses.file_licenses(
        spark.createDataFrame(files, "id long, path string, text string")).collect())
    assert got == [
        (1, "Apache-2.0", None), (2, "GPL-3.0-only", "a/b"), (3, "GPL-3.0-only", None), (4, "Apache-2.0", "a"),
        (5, "CC-BY-NC-4.0", None), (6, None, None), (7, "GPL-3.0-only", "a/b"), (8, None, None), (9, None, None), (9, None, None)]


def test_whole_licences_and_wrapped_notices(spark):
    prose = "The river runs past the old mill under the bridge. " * 5
    whole = {path.stem: path.read_text() for path in licenses.TEXTS.glob("*.txt")}
    files = [(f"{name}/LICENSE", "Copyright (c) 2020 Jane Doe and others\n\n" + text) for name, text in whole.items()]
    files += [(f"{name}/src/main.txt", prose) for name in whole]
    wrapped = {name: "\n".join(f" * {line}" for line in textwrap.wrap(text, 60)) for name, text in licenses.HEADERS}
    files += [(f"header/{name}", f"/*\n * Copyright 2020 Jane Doe\n{text}\n */\n\n{prose}") for name, text in wrapped.items()]
    files += [("header/GPL-3.0-only", f"{prose}\nThis work is licensed under the GNU\nGeneral Public License, version 3\n{prose}")]
    # A made-up twin of a long licence under another title.
    files += [("twin/LICENSE", whole["GPL-3.0-only"].replace("GNU GENERAL", "GNU AFFERO GENERAL")), ("twin/main.txt", prose)]
    got = {r.path: r for r in licenses.file_licenses(spark.createDataFrame(
        [(i, *f) for i, f in enumerate(files)], "id long, path string, text string")).collect()}
    for name in whole:
        assert got[f"{name}/LICENSE"].license == name
        assert (got[f"{name}/src/main.txt"].license, got[f"{name}/src/main.txt"].inherited_from) == (name, name)
    for name in [*wrapped, "GPL-3.0-only"]:
        assert got[f"header/{name}"].license == name
    assert got["twin/main.txt"].license is None


def test_notices_in_documents(spark, documents, odd_docs):
    text = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{documents}/documents.parquet").collect()}
    got = {r.doc_id: r for r in licenses.document_licenses(spark, documents).collect()}
    assert got.keys() == text.keys()
    for i, r in got.items():
        assert (r.license is not None and r.inherited_from is None) == ("icensed under" in text[i]), text[i]
    assert licenses.file_licenses(odd_docs.selectExpr("doc_id AS id", "lang AS path", "text").limit(0)).count() == 0
