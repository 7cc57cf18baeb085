"""Token ids, packing and token files against the tokenizers library itself."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from vaultweave.llm import packing, token_files
from vaultweave.llm.token_ids import DocumentEncoder
from vaultweave.sources.workspace import work_location


def encoded(path: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [e.ids + [1] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_tokenizer", "word_tokenizer"])
def test_ids_are_those_of_whole_texts(name, request, odd_rows):
    path = request.getfixturevalue(name)
    rng = random.Random(3)
    texts = [t for _, t in odd_rows] + [
        "".join(rng.choice(" \n\t.,'aBs1é\u3000") for _ in range(rng.randrange(12))) for _ in range(3000)]
    ids, at = DocumentEncoder(Path(path).read_text()).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == encoded(path, texts)


@pytest.mark.parametrize("kind", ["bytes in a sequence", "metaspace", "cased words"])
def test_ids_with_other_kinds_of_tokenizers(kind):
    """Tiny vocabularies made up for the test."""
    letters = {c: k for k, c in enumerate("?abcABC.,\u0120\u2581")}
    model = models.BPE(vocab=letters | {"ab": 20, "\u0120a": 21, "\u2581a": 22, "AB": 23},
                       merges=[("a", "b"), ("\u0120", "a"), ("\u2581", "a"), ("A", "B")], unk_token="?")
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = {
        "bytes in a sequence": pre_tokenizers.Sequence([pre_tokenizers.ByteLevel(add_prefix_space=True)]),
        "metaspace": pre_tokenizers.Metaspace(), "cased words": pre_tokenizers.Whitespace()}[kind]
    texts = ["ab AB, cab.", " a  b", "", None, "ABab\nc a"]
    ids, at = DocumentEncoder(tokenizer.to_str()).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [
        tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]


def test_pieces_rebuild_every_document(odd_documents, odd_rows, byte_tokenizer):
    pieces = packing.pack_documents(odd_documents.repartition(2), byte_tokenizer, capacity=64).collect()
    places, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        places[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id, p.doc_tokens].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(p.length for p in pieces) > 0.97 * 64 * (len(places) - 2)
    expected = sorted(i for ids in encoded(byte_tokenizer, [t for _, t in odd_rows]) for i in ids)
    assert sorted(i for parts in documents.values() for _, ids in parts for i in ids) == expected
    texts = dict(odd_rows)
    for doc_id in (5, 6, 7, 8, -3):
        (parts,) = [v for k, v in documents.items() if k[0] == doc_id]
        assert [i for _, ids in sorted(parts) for i in ids] == encoded(byte_tokenizer, [texts[doc_id]])[0]


def test_differencing_gives_near_equal_windows():
    rng = random.Random(1)
    sizes = [rng.randrange(1, 500) for _ in range(300)]
    sums = np.bincount(packing.difference(sizes, 20), sizes)
    assert len(sums) == 20 and sums.sum() == sum(sizes) and sums.max() - sums.min() <= 5
    dealt = packing.deal([6, 6, 6], 10)  # two windows would do for the sum alone
    assert sorted(dealt.tolist()) == [0, 1, 2]


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_planes_round_trip(planes):
    for ids in (np.zeros(0, np.uint32), np.arange(1001, dtype=np.uint32) * 4_000_003):
        assert (token_files.from_planes(token_files.to_planes(ids, planes), len(ids), planes) == ids).all()


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_token_files_hold_every_document_in_order(spark, odd_documents, odd_rows, word_tokenizer, planes):
    path = work_location(spark, "tokens")
    token_files.write_token_store(odd_documents, path, word_tokenizer, planes=planes)
    rows = sorted(token_files.read_token_store(spark, path).collect(), key=lambda r: r.start)
    ids = encoded(word_tokenizer, [t for _, t in odd_rows])
    wanted = sorted((-99 if i is None else i, len(x), zlib.crc32(np.array(x, "<u4").tobytes()))
                    for (i, _), x in zip(odd_rows, ids))
    assert sorted((-99 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == wanted
    names = [-99 if r.doc_id is None else r.doc_id for r in rows]
    assert names == sorted(names)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]


def test_no_documents(spark, no_documents, byte_tokenizer):
    assert packing.pack_documents(no_documents, byte_tokenizer).count() == 0
    path = work_location(spark, "tokens")
    token_files.write_token_store(no_documents, path, byte_tokenizer)
    assert token_files.read_token_store(spark, path).count() == 0
