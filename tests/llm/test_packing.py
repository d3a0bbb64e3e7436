import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.packing import TOKENIZER_FILE, pack_documents, piece_lengths


def test_lengths_are_binary_digits():
    assert piece_lengths(2048 + 5, 1024) == [1024, 1024, 4, 1]
    assert piece_lengths(1023, 1024) == [512, 256, 128, 64, 32, 16, 8, 4, 2, 1]
    assert piece_lengths(1, 1) == [1]


def test_pieces_join_to_the_tokens_of_every_document(spark):
    texts = [None, "", "It's a test.", " " * 200_000 + "x", "word " * 5000, "É٣\u0085  <|endoftext|> 'LL", "tab\t\n\n x"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(None, "a", 1)], "doc_id long, text string, length int")
    rows = pack_documents(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert all(r.length & (r.length - 1) == 0 and r.length <= 1024 and r.doc_tokens == len(ids) for r in pieces)
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert [r.length for r in rows if r.doc_id is None] == [2]


def test_no_documents_and_lengths_that_are_no_power(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs, longest=1000)
