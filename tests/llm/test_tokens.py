import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import prose
from tidewire.llm.packing import pack, piece_lengths, stored_by_length
from tidewire.llm.token_counts import CountTree, recount_edited, with_count_trees
from tidewire.llm.token_files import Boundaries, read_token_files, write_token_files
from tidewire.llm.tokenizing import encoder


@pytest.fixture(scope="module")
def whole(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def rows_by_id(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_words_give_the_ids_of_whole_texts(vocabulary, whole, sf_documents, odd_documents):
    words = encoder(vocabulary)
    # Text made up for the test: marks that combine with spaces, line ends and contractions.
    texts = [r[1] for docs in (sf_documents, odd_documents) for r in rows_by_id(docs)]
    texts += ["a \u0301b\n\u0301c", "x\r\ny\u0085z\x1cq", "it's ' s 'tis", "ΑΣ ΑΣ. İI", "<|endoftext|>a <|startoftext|>", "  ", "\n",
              "<|EndOfText|> <|ENDOFTEXT|>, x<|StartOfText|>Y", "THE<|endoftext|>End."]
    for text in texts:
        assert np.frombuffer(words.encode(text), words.dtype).tolist() == whole(text)


def test_token_files_round_trip(spark, scratch, vocabulary, whole, sf_documents, odd_documents):
    for name, docs in (("all", sf_documents), ("odd", odd_documents.where("doc_id is not null"))):
        write_token_files(docs, f"{scratch}/{name}", vocabulary)
        start, expected = 0, []
        for doc, text in rows_by_id(docs):
            ids = [*whole(text), 1]
            expected.append((doc, start, len(ids), crc(ids)))
            start += len(ids)
        found = [tuple(r) for r in read_token_files(spark, f"{scratch}/{name}").collect()]
        assert sorted(found) == expected


def test_token_files_of_nothing_and_of_rows_without_id(spark, scratch, vocabulary, odd_documents):
    write_token_files(odd_documents, f"{scratch}/nulls", vocabulary)
    assert read_token_files(spark, f"{scratch}/nulls").count() == odd_documents.count()
    write_token_files(odd_documents.limit(0), f"{scratch}/none", vocabulary)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("offsets", [[0], [7], [1, 1, 1, 2], [5, 10**12], list(range(1, 5000, 3)), [3] * 2000])
def test_boundaries(offsets):
    coded = Boundaries.of(np.array(offsets))
    assert coded.all().tolist() == offsets
    assert [coded.select(i) for i in range(len(offsets))] == offsets


def test_boundaries_are_small():
    offsets = np.cumsum(np.random.default_rng(1).integers(1, 2000, 10_000))
    coded = Boundaries.of(offsets)
    assert 8 * (len(coded.low) + len(coded.high)) < 10_000 * (2 + np.log2(offsets[-1] / 10_000)) + 64


def test_packing_keeps_every_id_once(vocabulary, whole, sf_documents, odd_documents):
    for docs in (sf_documents, odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])):
        texts, pieces = dict(rows_by_id(docs)), {}
        rows = stored_by_length(pack(docs, vocabulary)).collect()
        assert len({r.sequence_id for r in rows}) == len(rows)
        for r in rows:
            assert r.offset == 0 and r.length & (r.length - 1) == 0 and r.length <= 4096 and len(r.ids) == 4 * r.length
            pieces.setdefault(r.doc_id, []).append(r)
        assert pieces.keys() == texts.keys()
        for doc, found in pieces.items():
            found.sort(key=lambda r: r.start)
            ids = [*whole(texts[doc]), 2]
            assert np.frombuffer(b"".join(r.ids for r in found), "<u4").tolist() == ids
            assert {r.doc_tokens for r in found} == {len(ids)}


def test_packing_odd_tables(vocabulary, odd_documents):
    assert pack(odd_documents.limit(0), vocabulary).count() == 0
    assert pack(odd_documents.where("doc_id is null and text is null"), vocabulary).select("doc_id", "length").collect() == [(None, 1)]


def test_piece_lengths():
    assert piece_lengths(5000) == [4096, 512, 256, 128, 8]
    assert piece_lengths(8192) == [4096, 4096]
    assert piece_lengths(1) == [1]


def test_edits_give_the_count_of_the_new_text(vocabulary, whole):
    words, rng = encoder(vocabulary), random.Random(5)
    for case in range(150):
        text = rng.choice([" ", "\n", "  "]).join(prose(case, rng.choice([0, 1, 40, 900])))
        tree = CountTree.of(text, words)
        for _ in range(3):
            edits, at = [], 0
            while (at := at + rng.randint(0, 700)) <= len(text) and len(edits) < 9:
                removed = min(rng.choice([0, 1, 5, 600]), len(text) - at)
                edits.append((at, removed, rng.choice(["", " ", "x", "new words, here", "y" * 40])))
                at += removed + 1
            new, at = [], 0
            for place, removed, inserted in edits:
                new += [text[at:place], inserted]
                at = place + removed
            expected = "".join([*new, text[at:]])
            text, _ = tree.edit(text, edits, words)
            assert text == expected
            assert tree.total == len(whole(text))


def test_few_characters_are_encoded_for_an_edit(spark, vocabulary, odd_documents):
    docs = with_count_trees(odd_documents, vocabulary).selectExpr(
        "*", "case when doc_id = 5 then array(named_struct('at', 100000, 'removed', 3, 'inserted', 'new')) end as edits")
    found = {r.doc_id: r for r in recount_edited(docs, vocabulary).collect()}
    assert 0 < found[5].encoded_chars < 2000 < found[5].chars_after
    assert all(r.tokens_before == r.tokens_after and not r.encoded_chars for r in found.values() if r.doc_id != 5)
    assert found[1].tokens_after == found[2].tokens_after == 0
