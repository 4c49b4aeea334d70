"""Sampled, lossless subword encoding with a public SentencePiece vocabulary.

Every text is a lattice of vocabulary pieces.  A forward pass sums the weight
of all ways to reach each position; walking backward, each step draws a piece
in proportion to the weight that leads there.  That is an exact draw from all
segmentations.  The random numbers are a hash of the row's key and the
position in its text, so a rerun gives the same pieces.  Pieces never cross
the end of a word, so equal words share one lattice and numpy handles all
words of a batch together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.llm.tables import read_table

UNIT = re.compile(r" *[^ \n]+|\n| +")
BASE = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xD6E8FEB86659FD93)
BATCH_CHARS = 4_000_000


def load_pieces(model_file: str) -> tuple[list[bytes], list[tuple[str, int]], list[int]]:
    """Bytes of each id, the (text, id) pieces usable in a lattice, ids of the 256 bytes.

    Spaces are written as spaces.  Control pieces decode to nothing.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    spelled, pieces, single = [], [], [0] * 256
    for i in range(model.get_piece_size()):
        text = model.id_to_piece(i)
        if model.is_byte(i):
            single[int(text[1:-1], 16)] = i
            spelled.append(bytes([int(text[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelled.append(b"")
        else:
            text = text.replace("▁", " ")
            spelled.append(text.encode())
            if UNIT.fullmatch(text):
                pieces.append((text, i))
    return spelled, pieces, single


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * SPREAD
    x = (x ^ (x >> np.uint64(32))) * SPREAD
    return x ^ (x >> np.uint64(32))


class PieceSampler:
    """Draws segmentations of whole texts; built from what ``load_pieces`` returns.

    A piece weighs 1 / (rank + 10), the usual fall of word frequencies, since
    the vocabulary stores merge ranks and no probabilities.  A character
    without a piece becomes its UTF-8 bytes.
    """

    def __init__(self, spelled: list[bytes], pieces: list[tuple[str, int]], single: list[int]) -> None:
        self.spelled, self.single = spelled, single
        self.longest = max(len(t) for t, _ in pieces)
        hashes = np.array([self._hash(t) for t, _ in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array([i for _, i in pieces], np.int32)[order]
        self.weights = -np.log(np.arange(len(pieces)) + 10.0)[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[hashes >> np.uint64(44)] = True

    @staticmethod
    def _hash(text: str) -> int:
        total, power = 0, 1
        for ch in reversed(text):
            total = (total + (ord(ch) + 1) * power) % 2**64
            power = power * int(BASE) % 2**64
        return total * int(SPREAD) % 2**64

    def lattices(self, units: list[str]):
        """Backward tables of all ``units``, which come longest first.

        Row ``first[t] + k`` belongs to position t of unit k and holds, for
        each piece length, the cumulated probability and the piece's id.
        """
        sizes = np.array([len(u) for u in units])
        longest = int(sizes[0])
        alive = np.searchsorted(-sizes, -np.arange(longest + 1), side="right")
        first = np.concatenate([[0], np.cumsum(alive[1:])])
        offsets = np.concatenate([[0], np.cumsum(sizes)])[:-1]
        chars = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        nodes = int(first[-1])
        chances = np.ones((nodes, self.longest), np.float32)
        ids = np.full((nodes, self.longest), -1, np.int32)
        total = [np.zeros(len(units))]
        for t in range(1, longest + 1):
            n, span = alive[t], min(t, self.longest)
            ways = np.full((n, span), -np.inf)
            value, power = np.zeros(n, np.uint64), 1
            row = first[t - 1]
            for size in range(1, span + 1):
                value += chars[offsets[:n] + (t - size)] * np.uint64(power)
                power = power * int(BASE) % 2**64
                spread = value * SPREAD
                maybe = np.flatnonzero(self.seen[spread >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.hashes, spread[maybe]), len(self.hashes) - 1)
                real = self.hashes[at] == spread[maybe]
                maybe, at = maybe[real], at[real]
                ways[maybe, size - 1] = total[-size][maybe] + self.weights[at]
                ids[row + maybe, size - 1] = self.ids[at]
            none = ids[row:row + n, 0] < 0
            ways[none, 0] = total[-1][:n][none] - 20.0
            top = ways.max(1, keepdims=True)
            share = np.exp(ways - top)
            summed = np.cumsum(share, 1)
            chances[row:row + n, :span] = summed / summed[:, -1:]
            total.append(top[:, 0] + np.log(summed[:, -1]))
            if len(total) > self.longest:
                total.pop(0)
        return first, chances, ids

    def encode(self, texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
        """Piece ids of each text; an empty text has none."""
        parts = [UNIT.findall(" " + t) if t else [] for t in texts]
        flat = list(chain.from_iterable(parts))
        known = {u: k for k, u in enumerate(sorted(set(flat), key=len, reverse=True))}
        rank = np.fromiter(map(known.__getitem__, flat), np.int32, len(flat))
        if not flat:
            return [np.zeros(0, np.int32) for _ in texts]
        first, chances, ids = self.lattices(list(known))
        left = np.fromiter(map(len, known), np.int32, len(known))[rank]
        ends = np.cumsum(left)
        sizes = np.array([len(t) + 1 if t else 0 for t in texts])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        place = ends - left
        owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
        keys = seeds.astype(np.int64).view(np.uint64)[owner] - bounds[owner].astype(np.uint64) * BASE
        out = np.full(bounds[-1], -2, np.int32)
        while len(rank):
            row = first[left - 1] + rank
            draw = _mix(keys + (place + left).astype(np.uint64) * BASE) >> np.uint64(40)
            size = 1 + np.argmax(chances[row] > (draw / 2.0**24).astype(np.float32)[:, None], axis=1)
            left = left - size
            out[place + left] = ids[row, size - 1]
            on = np.flatnonzero(left)
            if len(on) < len(left):
                rank, left, place, keys = rank[on], left[on], place[on], keys[on]
        return [self._spell(out[a:b], text) for a, b, text in zip(bounds[:-1], bounds[1:], texts, strict=True)]

    def _spell(self, marks: np.ndarray, text: str) -> np.ndarray:
        """Drop places inside pieces and write characters without a piece as bytes."""
        bare = np.flatnonzero(marks == -1)
        if not len(bare):
            return marks[marks != -2]
        done, at = [], 0
        for i in bare.tolist():
            done.append(marks[at:i])
            done.append(np.array([self.single[b] for b in text[i - 1].encode("utf-8", "surrogatepass")], np.int32))
            at = i + 1
        joined = np.concatenate([*done, marks[at:]])
        return joined[joined != -2]

    def decode(self, ids: np.ndarray) -> str:
        """The exact text that ``ids`` came from."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, sampled ``piece_ids``, ``n_pieces`` and whether they decode to the exact text.

    One row per input row.  Null and empty texts have no pieces; rows with the
    same id and text get the same pieces.
    """
    sent = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = PieceSampler(*sent.value)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            group = np.cumsum([len(t) for t in texts]) // BATCH_CHARS
            for g in np.unique(group):
                rows = np.flatnonzero(group == g)
                own = [texts[i] for i in rows]
                ids = sampler.encode(own, batch["seed"].to_numpy()[rows])
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[rows].array, "piece_ids": ids,
                    "n_pieces": [len(x) for x in ids],
                    "lossless": [sampler.decode(x) == t for x, t in zip(ids, own, strict=True)]})

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("seed"))
    kind = dict(docs.dtypes)["doc_id"]
    return keyed.mapInPandas(rows, f"doc_id {kind}, piece_ids array<int>, n_pieces int, lossless boolean")


def default_model() -> str:
    """The 32k-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_texts(read_table(spark, data_dir, "documents"), default_model())
