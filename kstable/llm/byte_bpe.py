"""Byte-level BPE: text to token ids and back, by a public vocabulary of ranks.

The pieces that a batch of texts brings up for the first time are one linked list of
tokens, with a barrier between pieces.  Pairs that the vocabulary can merge wait in
one bucket per rank; a bitmap in two levels tells the lowest rank in use by finding
its first set bit, and that rank's pairs merge together.  Positions whose tokens have
merged otherwise in the meantime are skipped when their bucket comes up.  A piece of
a million bytes is no problem: there are at most as many steps as ranks.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kstable.session import read_table

#: Splits a text into the pieces that are encoded separately; white space is Unicode's.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
#: Pieces whose ids a worker remembers from one batch to the next.
REMEMBERED = 600_000
#: Bytes of new pieces that are merged together; a longer piece is merged alone.
MERGED_BYTES = 1 << 22
_LEAF = 8
_IN_LEAF = (1 << _LEAF) - 1


class RankQueue:
    """Positions in one bucket per rank, lowest rank first."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.leaves: dict[int, int] = defaultdict(int)
        self.top = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        order = ranks.argsort(kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[start:end])
                continue
            self.buckets[rank] = [positions[start:end]]
            self.leaves[rank >> _LEAF] |= 1 << (rank & _IN_LEAF)
            self.top |= 1 << (rank >> _LEAF)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions in ascending order."""
        leaf = (self.top & -self.top).bit_length() - 1
        bits = self.leaves[leaf]
        rank = leaf << _LEAF | (bits & -bits).bit_length() - 1
        self.leaves[leaf] = bits & (bits - 1)
        if not self.leaves[leaf]:
            self.top &= self.top - 1
        positions = np.concatenate(self.buckets.pop(rank))
        positions.sort()
        return rank, positions


class BytePairEncoder:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file.

    The ranks must come from BPE training, in which a token's parts rank before it;
    then all pairs of one rank can merge in one step.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self._start()

    def _start(self) -> None:
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(self.pattern).findall
        self.barrier = max(self.tokens) + 1
        self.byte_ranks = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        rank_of = self.ranks.get
        joins = sorted(
            (left * (self.barrier + 1) + right, rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := rank_of(token[:cut])) is not None and (right := rank_of(token[cut:])) is not None
        )
        self.joins, self.joined = np.array([*joins, (np.iinfo(np.int64).max, -1)], dtype=np.int64).T.copy()
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict()  # a new piece gets the next number
        self.numbers.default_factory = self.numbers.__len__
        self.known: list[bytes] = []  # ids by the piece's number

    def __getstate__(self) -> tuple:
        return self.ranks, self.pattern

    def __setstate__(self, state: tuple) -> None:
        self.ranks, self.pattern = state
        self._start()

    @classmethod
    def from_file(cls, path: str) -> BytePairEncoder:
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def _rank_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair makes, -1 where there is none."""
        pairs = left.astype(np.int64) * (self.barrier + 1) + right
        at = self.joins.searchsorted(pairs)
        return np.where(self.joins[at] == pairs, self.joined[at], -1).astype(np.int32)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as 32-bit numbers: its leftmost pair of lowest rank merges next."""
        sizes = np.array([len(piece) for piece in pieces])
        n = int(sizes.sum()) + len(pieces) + 1
        token = np.full(n, self.barrier, dtype=np.int32)
        inside = np.ones(n, dtype=bool)
        inside[np.cumsum([0, *(sizes + 1)])] = False
        token[inside] = self.byte_ranks[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after = np.arange(1, n + 1, dtype=np.int32)
        before = np.arange(-1, n - 1, dtype=np.int32)
        pair = np.append(self._rank_of_pairs(token[:-1], token[1:]), np.int32(-1))
        queue = RankQueue()
        mergeable = (pair >= 0).nonzero()[0].astype(np.int32)
        queue.push(pair[mergeable], mergeable)
        while queue.top:
            rank, at = queue.pop()
            at = at[pair[at] == rank]
            overlaps = at[1:] == after[at[:-1]]
            if overlaps.any():  # as in "aaaa": every other one, from the left
                place = np.arange(len(at))
                first = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, place))
                at = at[(place - first) % 2 == 0]
            gone = after[at]
            following = after[gone]
            token[at], token[gone], pair[gone] = rank, -1, -1
            after[at], before[following] = following, at
            fresh = np.concatenate([before[at], at])
            fresh.sort()
            fresh = fresh[np.append(True, fresh[1:] != fresh[:-1])] if len(fresh) else fresh
            pair[fresh] = ranks = self._rank_of_pairs(token[fresh], token[after[fresh]])
            queue.push(ranks[ranks >= 0], fresh[ranks >= 0])
        left = token[token >= 0]
        barriers = ((left == self.barrier).nonzero()[0] * 4).tolist()
        ids = left.tobytes()
        return [ids[start + 4 : end] for start, end in zip(barriers, barriers[1:])]

    def _learn(self) -> None:
        """Ids of the pieces that got a number since the last call."""
        block: list[bytes] = []
        size = 0
        for piece in list(islice(self.numbers, len(self.known), None)):
            block.append(piece.encode())
            size += len(block[-1])
            if size >= MERGED_BYTES:
                self.known += self.merge(block)
                block, size = [], 0
        if block:
            self.known += self.merge(block)

    def packed(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self._forget()
        number = self.numbers.__getitem__
        numbered = [np.fromiter(map(number, self.pieces(text)), dtype=np.int32) for text in texts]
        self._learn()
        return [b"".join(map(self.known.__getitem__, numbers.tolist())) for numbers in numbered]

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.packed([text])[0], dtype=np.int32).tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def vocabulary_file(folder: str | None = None) -> str:
    """The rank file in a tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _ids(packed: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))


def encoded(spark: SparkSession, text: Column, encoder: BytePairEncoder) -> Column:
    """Token ids of a text column as array<int>; a null or empty text has none."""
    shared = spark.sparkContext.broadcast(encoder)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        return _ids(shared.value.packed([text.as_py() or "" for text in texts]))

    return encode(text.cast("string"))


def decoded(spark: SparkSession, ids: Column, encoder: BytePairEncoder) -> Column:
    """The bytes that token ids stand for; null where the ids are null."""
    shared = spark.sparkContext.broadcast(encoder)

    @F.arrow_udf(T.BinaryType())
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(row.values.to_pylist()) if row.is_valid else None for row in rows], pa.binary())

    return decode(ids)


def round_trip(spark: SparkSession, text: Column, encoder: BytePairEncoder) -> Column:
    """Struct of a text's token ids and the bytes decoded from them, made in one go."""
    shared = spark.sparkContext.broadcast(encoder)

    @F.arrow_udf(T.StructType().add("ids", T.ArrayType(T.IntegerType())).add("bytes", "binary"))
    def there_and_back(texts: pa.Array) -> pa.Array:
        packed = shared.value.packed([text.as_py() or "" for text in texts])
        back = [shared.value.decode(np.frombuffer(ids, dtype=np.int32).tolist()) for ids in packed]
        return pa.StructArray.from_arrays([_ids(packed), pa.array(back, pa.binary())], names=["ids", "bytes"])

    return there_and_back(text.cast("string"))


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with a column of token ids, which replaces one of that name.

    Every row comes back; null and empty texts have no ids.
    """
    encoder = BytePairEncoder.from_file(vocabulary_file(tokenizer_dir))
    return docs.withColumn(ids_col, encoded(docs.sparkSession, F.col(text_col), encoder))


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): a round trip through token ids.

    The digests are of the decimal ids joined by spaces, and of the decoded bytes,
    which are the text itself in UTF-8.
    """
    encoder = BytePairEncoder.from_file(vocabulary_file(tokenizer_dir))
    spark = docs.sparkSession
    both = docs.select("doc_id", round_trip(spark, F.col("text"), encoder).alias("both"))
    return both.select(
        "doc_id",
        F.size("both.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("both.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("both.bytes", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    return token_digests(read_table(spark, tables_dir, "documents"))
