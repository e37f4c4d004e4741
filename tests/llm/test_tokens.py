"""Token counts, encodings and packing against the tokenizer libraries."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loglens.llm import chunked_bpe
from loglens.llm.chunked_bpe import ChunkEncoder, encoding_digests
from loglens.llm.packing import Packer, pack_documents
from loglens.llm.token_counts import PieceCounter, token_counts
from loglens.llm.word_encoder import WordEncoder

ODD = ["", " ", "a  b ", "\n\t", "日本語 漢字", "é é ß İ", "😀😀", "<|endoftext|> x<s>", "\x00a", "it's 123", "a" * 3001, "▁a ▁", " " * 77]


def texts(n=1500):
    pick = random.Random(1)
    signs = ["a", "the ", "et", " ", "  ", "\n", "è", "日", "1", ",", "'s", "<|", "▁", " ", "É"]
    return ODD + ["".join(pick.choice(signs) for _ in range(pick.randrange(120))) for _ in range(n)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_piece_counts_equal_the_library(folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    expected = [len(ids) for ids in SentencePieceProcessor(model_file=path).encode(texts(), num_threads=1)]
    assert PieceCounter(path).count([t.encode() for t in texts()]) == expected


def test_word_ids_equal_the_library(folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts(), add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in WordEncoder(path).encode([t.encode() for t in texts()])] == expected


def test_chunks_are_joined_exactly_and_decode_to_the_text(folder, monkeypatch):
    monkeypatch.setattr(chunked_bpe, "CHUNK_BITS", 4)
    monkeypatch.setattr(chunked_bpe, "MIN_BREAKS", 2)
    path = os.path.join(folder, "byte_bpe_50k.json")
    encoder, library = ChunkEncoder(path), Tokenizer.from_file(path)
    encoded = encoder.encode([t.encode() for t in texts()])
    assert [ids.tolist() for ids in encoded] == [e.ids for e in library.encode_batch(texts(), add_special_tokens=False)]
    assert [encoder.decode(ids) for ids in encoded] == texts()


@pytest.mark.parametrize("kind", ["spaces", "letters", "one letter"])
def test_very_long_texts(folder, kind):
    pick = random.Random(5)
    text = {"spaces": lambda: "a" + " " * 2_000_000 + "b", "letters": lambda: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=1_000_000)), "one letter": lambda: "a" * 1_000_000}[kind]()
    file = lambda name: os.path.join(folder, name)
    raw = [text.encode()]
    assert PieceCounter(file("piece_bpe_32k.model")).count(raw) == [len(SentencePieceProcessor(model_file=file("piece_bpe_32k.model")).encode(text))]
    library = lambda name: Tokenizer.from_file(file(name)).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(WordEncoder(file("word_bpe_49k.json")).encode(raw)[0], "<u4").tolist() == library("word_bpe_49k.json")
    assert ChunkEncoder(file("byte_bpe_50k.json")).encode(raw)[0].tolist() == library("byte_bpe_50k.json")


def test_rows_with_nulls_repeats_and_other_columns(spark, folder):
    docs = spark.createDataFrame([(1, None, 7), (1, "a b", 8), (None, "", 9)], "doc_id long, text string, n_tokens int")
    counted = token_counts(docs, os.path.join(folder, "piece_bpe_32k.model"), limit=1).collect()
    assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in counted) == [(0, 0, False), (0, 0, False), (3, 2, True)]
    digests = encoding_digests(docs, os.path.join(folder, "byte_bpe_50k.json")).collect()
    assert sum(r.decoded_sha256 == hashlib.sha256(b"").hexdigest() for r in digests) == 2
    assert token_counts(docs.limit(0), os.path.join(folder, "piece_bpe_32k.model")).count() == 0


@pytest.mark.parametrize("lengths", [[3000] * 50, [1] * 9, [4096, 9000, 1], [random.Random(2).randrange(1, 6000) for _ in range(800)]])
def test_packing_fills_sequences_and_cuts_no_token(lengths):
    packer, pieces = Packer(4096, 0), []
    for doc, n in enumerate(lengths):
        pieces += packer.add(doc, np.arange(n, dtype="<u4").tobytes())
    pieces += packer.finish()
    covered, filled = defaultdict(list), defaultdict(list)
    for doc, start, length, crc, tokens, sequence, offset in pieces:
        assert crc == zlib.crc32(np.arange(start, start + length, dtype="<u4").tobytes()) and tokens == lengths[doc]
        covered[doc].append((start, length))
        filled[sequence].append((offset, length))
    for spans, total in [*((covered[d], n) for d, n in enumerate(lengths)), *((s, None) for s in filled.values())]:
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        assert end == total if total else end == 4096 or end & (end - 1) == 0


def test_packing_gives_an_empty_text_its_end_token(spark, folder):
    docs = spark.createDataFrame([(1, None), (2, "a cat")], "doc_id long, text string")
    pieces = pack_documents(docs, os.path.join(folder, "word_bpe_49k.json")).collect()
    assert sum(p.length for p in pieces) == 4 and {p.doc_id: p.doc_tokens for p in pieces} == {1: 1, 2: 3}
