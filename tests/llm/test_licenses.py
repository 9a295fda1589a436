import re

from tidewire.llm.licenses import PHRASES, scan_licenses

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_match_plain_python(sf_documents, odd_documents):
    for docs in (sf_documents, odd_documents):
        texts = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
        found = scan_licenses(docs).collect()
        assert len(found) == docs.count()
        for r in found:
            if r.doc_id is not None:
                assert tuple(r[1:6]) == expected(texts[r.doc_id])
                assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
                assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_notices(spark):
    # Notices and near misses made up for the test.
    texts = {
        "cc by, CC-BY cc_by x cc by": (4, "cc-by", "cc-by"), "Licensed under CC BY-NC 4.0.": (1, "cc-by", "cc-by,cc-by-nc"),
        "Released under the MIT License.": (0, "", "mit"), "the license of MIT": (0, "", ""), "by cc": (0, "", ""),
        "Licensed under the Apache License, Version 2.0.": (0, "", "apache"), "all rights were reserved": (0, "", ""),
        "GNU GENERAL PUBLIC LICENSE, all rights reserved": (2, "gpl,reserved", "gpl,reserved"), "général public license": (0, "", "")}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_base, r.base_labels, r.labels) for r in scan_licenses(docs).collect()}
    assert found == dict(enumerate(texts.values()))


def test_a_whole_notice_scores_higher(spark):
    docs = spark.createDataFrame([(0, "x Released under the MIT License."), (1, "mit license")], "doc_id long, text string")
    whole, part = [r.score for r in scan_licenses(docs).orderBy("doc_id").collect()]
    assert 0 < part < whole <= 1


def test_empty_table(odd_documents):
    assert scan_licenses(odd_documents.limit(0)).count() == 0
