"""Grammar-compressed token files against the tokenizers library and exact round trips."""

from __future__ import annotations

import os
import tempfile
import zlib

import numpy as np
import pytest
import tokenizers

from roastery.llm.grammar_codes import compress, expand, expand_between
from roastery.llm.token_files import read_token_files, write_token_files

# Made up for the tests: repeated phrases, white space, a special token's name, another script.
TEXTS = [None, "", " ", "same words " * 300, "same words again", "x  <|endoftext|> y", "line\n\nend\n", "中文 é", "same words again"]
IDS = [7, 3, None, 12, 5, 900, 1, 2, 5]


def test_grammars_give_back_their_ids():
    chance = np.random.default_rng(4)
    for _ in range(400):
        ids = chance.integers(0, chance.integers(1, 6), chance.integers(0, 300)).astype("<u4")
        grammar = compress(ids)
        assert expand(grammar).tolist() == ids.tolist()
        start, stop = sorted(chance.integers(0, len(ids) + 1, 2).tolist())
        if start < stop:
            assert expand_between(grammar, start, stop).tolist() == ids[start:stop].tolist()
    assert len(compress(np.zeros(4096, dtype="<u4")).symbols) <= 16


@pytest.fixture(scope="module")
def written(spark):
    path = tempfile.mkdtemp(prefix="token-files-")
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in zip(IDS, TEXTS, strict=True)], "doc_id long, text string, start double")
    write_token_files(docs, path)
    return path


def test_files_hold_all_ids_in_order(spark, written):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = sorted(read_token_files(spark, written).collect(), key=lambda r: r.start)
    expected = sorted(
        (-1 if i is None else i, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in zip(IDS, TEXTS, strict=True)
    )
    assert [-1 if r.doc_id is None else r.doc_id for r in rows] == [i for i, _ in expected]
    start = 0
    for row, ids in zip(rows, [e for _, e in expected], strict=True):
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(row.ids)
        start += len(ids)


def test_single_documents_are_decoded_alone(spark, written):
    every = {(r.doc_id, r.start): r.ids for r in read_token_files(spark, written).collect()}
    some = read_token_files(spark, written, doc_ids=[5, 12, 404]).collect()
    assert {(r.doc_id, r.start): r.ids for r in some} == {k: v for k, v in every.items() if k[0] in (5, 12)}


def test_an_empty_table_gives_empty_files(spark):
    path = tempfile.mkdtemp(prefix="token-files-")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path)
    assert read_token_files(spark, path).count() == 0
