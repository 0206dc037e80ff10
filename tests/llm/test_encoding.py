"""Encoding, decoding and token files against the tokenizer's own library."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanflow.llm.encoding import IDS, Codec, encoding_digests, tokenizer_path
from loanflow.llm.token_files import SequenceReader, read_token_files, token_file_digests, write_token_files
from tests.llm.conftest import documents


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(tokenizer_path())


def test_fragments_encode_as_whole_texts_do(reference):
    r = random.Random(1)
    parts = ["a", "b", "Z", "q", "x", "'", "'s", "'re", "'ll", " ", "  ", "\n", "\t", " ", "　", " ", "é", "ß", "中", "😀"]
    parts += [".", "!", "%%", "1", "23", "<|endoftext|>", "<|", "|>", "\x1c", "\x85", "\r\n", "The", "​", "\x00"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 14))) for _ in range(20_000)]
    codec = Codec(tokenizer_path(), most_bytes=1 << 18)
    for text, ids, expected in zip(texts, codec.encode([t.encode() for t in texts]), reference.encode_batch(texts, add_special_tokens=False)):
        ids = np.frombuffer(ids, IDS)
        assert ids.tolist() == expected.ids, repr(text)
        assert codec.decode(ids) == reference.decode(expected.ids, skip_special_tokens=False)


def test_decoding_partial_characters(reference):
    codec = Codec(tokenizer_path())
    ids = reference.encode("日本語😀", add_special_tokens=False).ids
    for cut in range(len(ids)):
        assert codec.decode(np.array(ids[:cut], IDS)) == reference.decode(ids[:cut], skip_special_tokens=False)


def test_digests_of_odd_texts(spark, odd_texts, reference):
    rows = {r.doc_id: r for r in encoding_digests(documents(spark, odd_texts), tokenizer_path()).collect()}
    assert len(rows) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encoding_digests(documents(spark, []), tokenizer_path()).count() == 0


def test_token_files_give_back_every_document(spark, tmp_path, odd_texts, reference):
    folder = str(tmp_path / "files")
    ids = random.Random(2).sample(range(-1000, 1000), len(odd_texts))
    write_token_files(documents(spark, odd_texts, ids=ids), folder, tokenizer_path(), length=64)
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == sorted(ids)
    start = 0
    for row in rows:
        expected = reference.encode(odd_texts[ids.index(row.doc_id)] or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens) == (start, len(expected))
        assert np.frombuffer(row.ids, IDS).tolist() == expected
        start += len(expected)
    crc = {r.doc_id: r.ids_crc32 for r in token_file_digests(spark, folder).collect()}
    assert crc == {r.doc_id: zlib.crc32(r.ids) for r in rows}

    index = spark.read.parquet(f"{folder}/index").orderBy("part", "at").collect()
    reader = SequenceReader(folder, index[0].file)
    held = sum(r.n_tokens for r in index if r.file == index[0].file)
    sequences = [reader.sequence(i) for i in range(-(-held // 64))]
    assert all(len(s) == len(m) == 64 for s, m in sequences)
    assert sum(sum(m.to_pylist()) for _, m in sequences) == held
    assert sequences[1][0].tolist() == reader.span(64, 64).tolist()


def test_token_files_of_an_empty_table(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "none"), tokenizer_path())
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
