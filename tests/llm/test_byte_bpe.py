"""Byte-level BPE against the tiktoken library, and exact round trips."""

from __future__ import annotations

import hashlib
import time

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kstable.llm.byte_bpe import BytePairEncoder, decoded, encode_documents, token_digests, vocabulary_file

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENCODER = BytePairEncoder.from_file(vocabulary_file())
LIBRARY = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ENCODER.ranks, special_tokens={})


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.text(max_size=80), st.text(alphabet="aeionth 'sre\n\t\x1c\x85 .,1é", max_size=120)))
def test_matches_library(text):
    ids = ENCODER.encode(text)
    assert ids == LIBRARY.encode_ordinary(text)
    assert ENCODER.decode(ids) == text.encode()


def test_every_token_encodes_to_itself():
    tokens, ranks = zip(*ENCODER.ranks.items())
    assert [int.from_bytes(ids, "little") for ids in ENCODER.merge(list(tokens))] == list(ranks)


@pytest.mark.parametrize("text", ["a" * 50_001, "thereinandonesth" * 3000, "ab" * 20_000 + "é" * 999])
def test_very_long_pieces(text):
    started = time.process_time()
    ids = ENCODER.encode(text)
    assert time.process_time() - started < 20
    assert ENCODER.decode(ids) == text.encode()
    assert ENCODER.encode(text[:3000]) == LIBRARY.encode_ordinary(text[:3000])


def test_tables(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-2, ""), (None, "<|endoftext|> x")], docs.schema)
    rows = docs.union(odd).repartition(3)
    texts = sorted((r.doc_id or 0, r.text or "") for r in rows.collect())
    expected = []
    for i, text in texts:
        ids = LIBRARY.encode_ordinary(text)
        sha = lambda b: hashlib.sha256(b).hexdigest()
        expected.append((i, len(ids), sha(" ".join(map(str, ids)).encode()), sha(text.encode())))
    got = sorted((r.doc_id or 0, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in token_digests(rows).collect())
    assert got == sorted(expected)
    encoder = BytePairEncoder.from_file(vocabulary_file())
    back = encode_documents(rows).select("text", decoded(spark, F.col("token_ids"), encoder).alias("back")).collect()
    assert all(bytes(r.back).decode() == (r.text or "") for r in back)
    assert encode_documents(docs.limit(0)).columns == ["doc_id", "text", "token_ids"]
