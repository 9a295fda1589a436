import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tidewire.llm.infill import fill_in_middle, restore

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text, seed=42, percent=50, suffix_first=80):
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", text, None, None
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    before, middle, after = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < suffix_first:
        return len(units), "spm", f"<S>{after}<P>{before}<M>{middle}", len(before), len(middle)
    return len(units), "psm", f"<P>{before}<S>{after}<M>{middle}", len(before), len(middle)


def check(docs, **settings):
    made = fill_in_middle(docs, **settings)
    assert made.columns == ["doc_id", "n", "form", "output", "prefix_chars", "middle_chars"]
    key = lambda row: tuple((x is not None, x) for x in row)
    rows = made.withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted((tuple(r) for r in rows), key=key) == sorted(
        ((i, *expected(i, t, **settings), t or "") for i, t in texts), key=key)
    return rows


def test_documents_match_plain_python_and_are_restored(sf_documents):
    forms = [r.form for r in check(sf_documents)]
    assert set(forms) == {"plain", "psm", "spm"}


@pytest.mark.parametrize("seed", [1, 2])
def test_odd_rows(odd_documents, seed):
    check(odd_documents, seed=seed, percent=100, suffix_first=50)
    assert fill_in_middle(odd_documents.limit(0)).count() == 0


def test_marks_and_control_characters(spark):
    # Made up for the test: marks, parts of marks, and characters with a meaning in patterns.
    texts = ["a <P> b", "x<S>", "<", "a < P > <P", "$1 \\$2 \\E ${x}", "  \n\n lead and trail \t ", " ", "\U0001f600 \U0001f600x  y", "one"]
    rows = [(i, t) for t in texts for i in range(12)]
    made = check(spark.createDataFrame(rows, "doc_id long, text string"), percent=100, suffix_first=50)
    assert {r.form for r in made if r.restored in texts[:2]} == {"plain"}
    assert {r.form for r in made if r.restored in texts[2:]} == {"psm", "spm"}


def test_very_long_texts(spark):
    rows = [(i, "word  " * 300_000 + " " * 100_000) for i in range(3)]
    check(spark.createDataFrame(rows, "doc_id long, text string"), percent=100)
