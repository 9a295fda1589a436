import random
import re

import numpy as np
import pytest

from tests.llm.conftest import prose
from tidewire.llm.runs import minimizers, periodic_runs, runs_of_texts


def expected(text):
    """All runs by trying every period at every word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found, dropped = {}, set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    runs = sorted((start, length, q) for (start, length), q in found.items())
    for start, length, q in runs:
        dropped |= set(range(start + q, start + length))
    return len(words), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def found(texts):
    return [(n, [tuple(r) for r in runs.tolist()], text.decode()) for n, runs, text in runs_of_texts(texts)]


def test_texts_over_few_words_match_plain_python():
    rng = random.Random(1)
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 120))).replace("", " ") for letters in ("a", "ab", "abc") for _ in range(400)]
    assert found(texts) == [expected(t) for t in texts]


@pytest.mark.parametrize("seed", range(4))
def test_runs_of_all_periods_in_prose_match_plain_python(seed):
    rng, texts = random.Random(seed), []
    for i in range(60):
        words = prose(100 * seed + i, rng.randint(30, 700), "abc")
        for _ in range(rng.randint(0, 3)):
            # A stretch from some word on repeats itself four times or a little less or more.
            at, period = rng.randrange(len(words)), rng.randint(1, 90)
            length = max(0, 4 * period + rng.randint(-2, 3 * period))
            unit = words[at:at + period]
            words[at:at] = [unit[k % len(unit)] for k in range(length)]
        texts.append(" ".join(words))
    wanted = [expected(t) for t in texts]
    assert found(texts) == wanted
    assert {q.bit_length() for _, runs, _ in wanted for _, _, q in runs} >= {3, 4, 5, 6, 7}


def test_long_periods():
    unit = " ".join(f"w{i}" for i in range(5_000))
    text = f"before {unit} {unit} {unit} {unit} w0 after"
    assert found([text, f"{unit} {unit} {unit}"]) == [
        (20_003, [(1, 20_001, 5_000)], f"before {unit} after"), (15_000, [], f"{unit} {unit} {unit}")]


def test_minimizers_match_their_definition():
    values = np.random.default_rng(2).integers(0, 9, 300).astype(np.uint64)
    for width in (1, 2, 7, 64, 300, 301):
        wanted = {int(i) + a for a in range(len(values) - width + 1)
                  for i in np.flatnonzero(values[a:a + width] == values[a:a + width].min())}
        assert set(minimizers(values, width).tolist()) == wanted


def test_documents_match_plain_python(sf_documents):
    texts = {r.doc_id: r.text for r in sf_documents.where("n_chars < 4000").collect()}
    for r in periodic_runs(sf_documents.where("n_chars < 4000")).collect():
        assert (r.n_words, [tuple(x) for x in r.runs], r.collapsed) == expected(texts[r.doc_id])


def test_odd_rows(odd_documents):
    result = periodic_runs(odd_documents)
    assert result.columns == ["doc_id", "n_words", "runs", "collapsed"]
    rows = result.collect()
    assert len(rows) == odd_documents.count()
    by_id = {r.doc_id: r for r in rows}
    assert [tuple(by_id[i])[1:] for i in (1, 2, 3, 4)] == [(0, [], ""), (0, [], ""), (0, [], ""), (1, [], "one")]
    assert ("no id here", [(0, 27, 3)]) in [(r.collapsed, [tuple(x) for x in r.runs]) for r in rows if r.doc_id is None]
    assert periodic_runs(odd_documents.limit(0)).count() == 0
