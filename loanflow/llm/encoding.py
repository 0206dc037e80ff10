"""Byte-level BPE encoding and decoding by splitting at forced boundaries.

A merge can join two bytes only inside some vocabulary token. Where two
neighbouring bytes occur side by side in no token at all, every encoding has a
boundary, so a text may be cut there and its fragments encoded on their own.
Fragments are mostly single words and recur constantly: each distinct one is
encoded once per worker and then looked up.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.text import chunks, in_small_batches, starts, utf8

TOKENIZER_FILE = "byte_bpe_50k.json"
IDS = np.dtype("<u4")
ENTRY_BYTES = 200  # what Python takes to remember a fragment, besides its bytes and ids
DIGESTED_TOGETHER = 1 << 16  # ids of a text
ENCODED_TOGETHER = 4096  # fragments; the tokenizer returns far more about each than its ids


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Path of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encodes and decodes as the tokenizer file's own library does, whole texts at a time."""

    def __init__(self, path: str, most_bytes: int = 128 << 20):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")

        alphabet = byte_alphabet()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        self.size = len(tokens)
        self._lengths = np.array([len(t) for t in tokens], np.int64)
        self._starts = starts(self._lengths)[:-1]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._cut = self._forced_pairs()
        self._known: dict[bytes, bytes] = {}
        self._held, self._most = 0, most_bytes

    def _forced_pairs(self) -> np.ndarray:
        """For each byte pair whether a text may be cut between the two.

        No token may hold the pair. Besides, how the tokenizer splits words must
        not depend on the other side: so no cut after white space (a run of it
        ends differently before a word), before an apostrophe (it may begin a
        contraction) or inside a character.
        """
        cut = np.ones((256, 256), bool)
        inside = np.ones(len(self._bytes), bool)
        inside[self._starts[self._lengths > 0]] = False
        at = np.flatnonzero(inside)
        cut[self._bytes[at - 1], self._bytes[at]] = False
        cut[[*range(0x09, 0x0E), *range(0x1C, 0x21)], :] = False
        cut[:, ord("'")] = False
        cut[:, 0x80:0xC0] = False
        return cut.ravel()

    def fragments(self, data: bytes, begins: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """Fragments of joined texts, and the number of fragments before each text's beginning."""
        buffer = np.frombuffer(data, np.uint8)
        cut = np.zeros(len(buffer) + 1, bool)
        cut[1:-1] = self._cut[(buffer[:-1].astype(np.uint16) << 8) | buffer[1:]]
        # White space outside ASCII ends in these byte pairs; treating a few other characters alike does no harm.
        at = np.flatnonzero(cut)
        at = at[(at > 1) & (buffer[at - 1] >= 0x80)]
        cut[at[np.isin(buffer[at - 2], (0xC2, 0x80, 0x81, 0x9A))]] = False
        cut[begins] = True
        places = np.flatnonzero(cut)
        ends = places.tolist()
        return [data[a:b] for a, b in zip(ends, ends[1:])], np.searchsorted(places, begins)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        out = []
        for chunk in chunks(texts):
            begins = starts(np.array([len(t) for t in chunk]))
            pieces, first = self.fragments(b"".join(chunk), begins)
            if self._held > self._most:
                self._known.clear()
                self._held = 0
            new = list(set(pieces).difference(self._known))
            for i in range(0, len(new), ENCODED_TOGETHER):
                some = new[i : i + ENCODED_TOGETHER]
                for piece, e in zip(some, self.tokenizer.encode_batch([p.decode("utf-8", "replace") for p in some], add_special_tokens=False)):
                    self._known[piece] = found = np.array(e.ids, IDS).tobytes()
                    self._held += len(piece) + len(found) + ENTRY_BYTES
            ids = list(map(self._known.__getitem__, pieces))
            first = first.tolist()
            out += [b"".join(ids[a:b]) for a, b in zip(first, first[1:])]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ends):
            return ""
        at = np.repeat(self._starts[ids] - ends + lengths, lengths) + np.arange(ends[-1])
        return self._bytes[at].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec per file and worker process."""
    return Codec(path)


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and token_ids (array of int) of every whole text, special tokens never added.

    A null or empty text has no ids. Repeated rows are encoded each on their own.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = codec(tokenizer).encode(utf8(batch.column("text")))
            offsets = starts(np.array([len(i) // IDS.itemsize for i in ids], np.int64)).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), IDS).view(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc_id", "token_ids"])

    rows = in_small_batches(documents).select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, token_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with the text of its token_ids as column text (in place of any column of that name)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("token_ids")
            at = column.offsets.to_numpy()
            ids = column.values.to_numpy(zero_copy_only=False)
            texts = [codec(tokenizer).decode(ids[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    rows = encoded.drop("text")
    return rows.mapInArrow(decode, rows.select("*", F.lit("").alias("text")).schema)


def encoding_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its ids (decimal, comma-joined) and of their text.

    Texts are encoded, decoded and digested in one step, a few at a time, so that neither ids nor decoded texts pile up.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(tokenizer)
        for batch in batches:
            found: list[tuple[int, str, str]] = []
            for chunk in chunks(utf8(batch.column("text"))):
                for encoded in known.encode(chunk):
                    ids = np.frombuffer(encoded, IDS)
                    decimal, text = hashlib.sha256(), hashlib.sha256(known.decode(ids).encode())
                    for i in range(0, len(ids), DIGESTED_TOGETHER):
                        decimal.update(("," * (i > 0) + ",".join(map(str, ids[i : i + DIGESTED_TOGETHER].tolist()))).encode())
                    found.append((len(ids), decimal.hexdigest(), text.hexdigest()))
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = in_small_batches(documents).select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
