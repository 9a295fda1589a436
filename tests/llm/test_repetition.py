import re
from collections import Counter

from tidewire.llm.repetition import drop_repetitive, repetition_measures


def expected(text):
    text = text or ""
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text)
    lines = [x for x in text.split("\n") if word.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_match_plain_python(sf_documents, odd_documents):
    for docs in (sf_documents, odd_documents):
        texts = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
        found = repetition_measures(docs).collect()
        assert len(found) == docs.count()
        for r in found:
            if r.doc_id is not None:
                assert tuple(r[1:7]) == expected(texts[r.doc_id]), r.doc_id
                assert not (r.base_failed and r.kept)


def test_repeated_passages_lines_and_symbols_fail(spark):
    clean = " ".join(f"word{i}" for i in range(200))
    passage = " ".join(f"again{i}" for i in range(30))
    texts = [clean, f"{clean} {passage} {passage}", "\n".join([clean] + ["the same line of text"] * 20), clean.replace("word", "#")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in repetition_measures(docs).where("kept").collect()] == [0]
    assert [tuple(r) for r in drop_repetitive(docs).collect()] == [(0, clean)]


def test_one_sentence_said_twice_stays(spark):
    # Made up for the test: 150 words, nine of which stand twice.
    words, sentence = [f"word{i:03}" for i in range(132)], [f"again{i}a" for i in range(9)]
    text = " ".join(words[:40] + sentence + words[40:90] + sentence + words[90:])
    measured = repetition_measures(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (measured.n_words, measured.n_repeat_words, measured.kept) == (150, 18, True)


def test_good_documents_stay(spark, sf, sf_documents):
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    good = repetition_measures(sf_documents).join(labels, "doc_id").where("quality = 1 and n_words >= 20")
    assert good.where("kept").count() >= 0.98 * good.count()


def test_rows_keep_their_columns(odd_documents):
    assert drop_repetitive(odd_documents).schema == odd_documents.schema
    assert drop_repetitive(odd_documents.limit(0)).count() == 0
    assert repetition_measures(odd_documents.limit(0)).count() == 0
