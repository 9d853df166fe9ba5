"""Licence files as projects ship them, and surrogates for personal data made up for the tests."""

from __future__ import annotations

import itertools
import os

import pytest

import corpus_pipeline
from strata.llm import licenses, surrogates, toxicity
from strata.llm.license_texts import LICENSES

SHIPPED = "/usr/share/common-licenses"


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_short_licences_with_title_and_other_list_marks(spark):
    bsd = LICENSES["BSD-3-Clause"].replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    texts = ["MIT License\n\nCopyright (c) 2021 Someone\n\n" + LICENSES["MIT"], "The MIT License (MIT)\r\n\r\n" + LICENSES["MIT"],
             "BSD 3-Clause License\n\nCopyright (c) 2020, Someone\nAll rights reserved.\n\n" + bsd,
             "ISC License\n\n" + LICENSES["ISC"], "The MIT License\nis a short text."]
    rows = licenses.scan_licenses(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["license_id"] for r in rows] == ["MIT", "MIT", "BSD-3-Clause", "ISC", None]


@pytest.mark.skipif(not os.path.isdir(SHIPPED), reason="no licence files on this machine")
def test_long_licences_are_known_whatever_their_layout(spark):
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-2.1": "LGPL-2.1-only", "MPL-2.0": "MPL-2.0"}
    def other_layout(text: str) -> str:
        """Capitals, no commas, and paragraphs in one line each; copyright lines stay lines."""
        paragraphs = text.upper().replace(",", "").split("\n\n")
        return "\r\n\r\n\r\n".join(p if "COPYRIGHT (C)" in p else "    " + " ".join(p.split()) for p in paragraphs)

    texts = [other_layout(open(f"{SHIPPED}/{n}", encoding="utf-8").read()) for n in names]
    rows = licenses.scan_licenses(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["license_id"] for r in rows] == list(names.values())


def test_crowded_short_forms_all_get_surrogates(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    found = [("email", f"{a}@{b}.co") for a, b in itertools.product(letters, letters)]
    found += [("ip", f"1.{b}.{c}.{d}") for b, c, d in itertools.product(range(1, 10), repeat=3)]
    found += [("given-m", n) for n in surrogates.GIVEN["m", "latin"]] + [("given-f", n) for n in surrogates.GIVEN["f", "latin"]]
    rows = surrogates.assign_surrogates(spark.createDataFrame(found, "kind string, value string"), "key").collect()
    assert {(r["kind"], r["value"]) for r in rows} == set(found) and len(rows) == len(found)
    assert len({(r["kind"], r["surrogate"]) for r in rows}) == len(found)
    assert not {(r["kind"], r["surrogate"]) for r in rows} & set(found)


def test_forms_that_are_found(spark):
    found = lambda text: [(kind, value) for _, _, kind, value in surrogates.entities(text)]
    assert found("Call 555-010-9999 or (555) 010-9999, id 078-05-1120.") == [
        ("phone", "555-010-9999"), ("phone", "(555) 010-9999"), ("social", "078-05-1120")]
    assert found("Mr John Paul Smith came.") == [("given-m", "John"), ("given-m", "Paul"), ("surname", "Smith")]
    assert found("Ada Hill wrote. Mrs Ada Hill left the hill; Ada Hill returned.") == [("given-f", "Ada"), ("surname", "Hill")] * 3
    assert found("ISBN 978-3-16-148410-0 and 2020-2021") == []
    texts = ["Mrs Ada Hill met Mr Adam Hill. Ada Hill left.", None, "No one."]
    rows = surrogates.pseudonymise(table(spark, texts), "key").orderBy("doc_id").collect()
    new = rows[0]["text"].replace(".", "").split()
    assert not {"Ada", "Adam", "Hill"} & set(new) and new[1:3] == new[7:9] and new[2] == new[6] and new[1] != new[5]
    assert [r["text"] for r in rows[1:]] == texts[1:]


def test_toxicity_without_two_classes(spark):
    labels = lambda *toxic: spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    docs = table(spark, ["a", "b", None, ""])
    assert toxicity.toxicity_scores(table(spark, []), labels()).count() == 0
    assert [r["predicted"] for r in toxicity.toxicity_scores(docs, labels()).collect()] == [0] * 4
    assert [r["predicted"] for r in toxicity.toxicity_scores(docs, labels(1, 1, 1, 1)).collect()] == [1] * 4


def test_token_stage_replaces_columns_of_its_results(spark):
    docs = table(spark, ["some text", None]).selectExpr("*", "'x' AS ids", "1 AS n_tokens", "2 AS other")
    result = corpus_pipeline.tokenisation(spark, docs, "")
    assert result.columns == ["doc_id", "text", "other", "ids", "n_tokens", "round_trip"]
    assert [r["round_trip"] for r in result.collect()] == [True, True]
