"""Align the tokens of two tokenizers over a corpus and count which ones go together.

Both tokenizers cut a text into runs of bytes.  Wherever tokens of both end at
the same byte, a group ends, and every token of one side is linked with every
token of the other in its group.  For each pair of ids the corpus keeps an
inverted index: documents are numbered within chunks, and a pair has one
compressed bitmap of documents for each chunk, plus bit planes for how often
the pair is linked in a document.  Chunks never share a document, so merging
bitmaps is a matter of adding their bits, and the same bitmaps carry the
scores of all pairs back to their documents.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bodega.llm.tables import read_table, settled

#: How byte-level BPE parts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_DOCS, CHUNK_CHARS = 4096, 16_000_000
#: Characters whose tokens are held at once, unless one text is longer.
SLICE_CHARS = 300_000
#: Bytes of an uncompressed bitmap; a shorter one lists its set bits in two bytes each.
PLAIN = CHUNK_DOCS // 8


class Side:
    """One tokenizer: encodes texts and knows the bytes of each id."""

    def __init__(self, encode, spelled: list[bytes]):
        self.encode, self.spelled = encode, spelled
        self.lengths = np.array([len(b) for b in spelled])
        self.names = np.array([[f"{i}{end}" for i in range(len(spelled))] for end in ",|;"], dtype=object)


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def byte_side(path: str) -> Side:
    """A byte-level BPE vocabulary in ``tokenizers`` JSON; its special tokens are plain text."""
    with open(path, encoding="utf-8") as file:
        made = json.load(file)
    special = {t["content"] for t in made["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in made["model"]["vocab"].items() if token not in special}
    spelled = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        spelled[i] = token
    model = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Side(lambda texts: [model.encode_ordinary(" " + t) for t in texts], spelled)


@lru_cache(maxsize=2)
def piece_side(path: str) -> Side:
    """A SentencePiece model, which puts a space before each text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    spelled = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in enumerate(pieces)]
    return Side(lambda texts: model.encode(texts, num_threads=1), spelled)


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, id) in order, and how often each occurs."""
    keys, counts = np.unique((group.astype(np.int64) << 20) | ids, return_counts=True)
    return keys >> 20, keys & 0xFFFFF, counts


def _bitmap(raw: bytes) -> bytes:
    """Positions in two bytes each, or one bit for each document where that is no longer."""
    if len(raw) < PLAIN:
        return raw
    bits = np.zeros(CHUNK_DOCS, np.uint8)
    bits[np.frombuffer(raw, "<u2")] = 1
    return np.packbits(bits).tobytes()


class Aligned:
    """Groups and links of some documents, found for all of them at once."""

    def __init__(self, a: Side, b: Side, texts: list[str]):
        self.size = len(texts)
        tokens_a, tokens_b, self.bytes = [], [], np.zeros(len(texts), np.int64)
        for i, (text, ids_a, ids_b) in enumerate(zip(texts, a.encode(texts), b.encode(texts), strict=True)):
            whole = b" " + text.encode()
            joined = [b"".join(map(side.spelled.__getitem__, ids)) for side, ids in ((a, ids_a), (b, ids_b))]
            if text and joined == [whole, whole]:
                self.bytes[i] = len(whole)
                tokens_a.append(np.array(ids_a, np.int32))
                tokens_b.append(np.array(ids_b, np.int32))
        none = [np.zeros(0, np.int32)]
        self.a, self.b = np.concatenate(tokens_a or none), np.concatenate(tokens_b or none)
        ends_a, ends_b = np.cumsum(a.lengths[self.a]), np.cumsum(b.lengths[self.b])
        shared = np.zeros(int(self.bytes.sum()) + 1, np.int8)
        shared[ends_a] += 1
        shared[ends_b] += 1
        before = np.cumsum(shared == 2, dtype=np.int32)
        self.group_a, self.group_b = before[ends_a - 1], before[ends_b - 1]
        self.groups = int(before[-1])
        self.in_a = np.bincount(self.group_a, minlength=self.groups)
        self.in_b = np.bincount(self.group_b, minlength=self.groups)
        document_ends = np.cumsum(self.bytes)
        self.document = np.searchsorted(document_ends, np.flatnonzero(shared == 2))
        self.names_a, self.names_b = a.names, b.names

    def counts(self) -> dict[str, np.ndarray | list[str]]:
        """What each document gets of its own."""
        values = {"n_a": self.in_a, "n_b": self.in_b, "n_groups": np.ones(self.groups), "n_links": self.in_a * self.in_b}
        return {name: self.per_document(v) for name, v in values.items()} | {"groups_sha256": self.digests()}

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.document, values, minlength=self.size).astype(np.int64)

    def digests(self) -> list[str]:
        """SHA-256 of each document's groups as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        last_a, last_b = np.cumsum(self.in_a), np.cumsum(self.in_b)
        ends_a, ends_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        ends_a[last_a - 1], ends_b[last_b - 1] = 1, 2
        spelled = np.empty(len(self.a) + len(self.b), dtype=object)
        spelled[np.arange(len(self.a)) + (last_b - self.in_b)[self.group_a]] = self.names_a[ends_a, self.a]
        spelled[np.arange(len(self.b)) + last_a[self.group_b]] = self.names_b[ends_b, self.b]
        stop = np.cumsum(self.per_document(self.in_a + self.in_b))
        return [hashlib.sha256("".join(spelled[s:e].tolist())[:-1].encode()).hexdigest() if e > s else ""
                for s, e in zip([0, *stop[:-1]], stop, strict=True)]

    def links(self, first_place: int) -> tuple[np.ndarray, ...]:
        """Distinct linked ids (a, b) of each document, its place and the number of links, sorted.

        Places go on from ``first_place``.
        """
        group_a, ids_a, counts_a = _distinct(self.group_a, self.a)
        group_b, ids_b, counts_b = _distinct(self.group_b, self.b)
        partners = np.bincount(group_b, minlength=self.groups)
        times = partners[group_a]
        left = np.repeat(np.arange(len(ids_a)), times)
        first = (np.cumsum(partners) - partners)[group_a] - (np.cumsum(times) - times)
        right = np.arange(len(left)) + first[left]
        key = ((ids_a[left] << 20 | ids_b[right]) << 16) | self.document[group_a[left]]
        order = np.argsort(key, kind="stable")
        key, count = key[order], (counts_a[left] * counts_b[right])[order]
        start = np.flatnonzero(np.diff(key, prepend=-1))
        key = key[start]
        return key >> 36, key >> 16 & 0xFFFFF, (key & 0xFFFF) + first_place, np.add.reduceat(count, start) if len(start) else count


def postings(parts: list[tuple[np.ndarray, ...]]) -> dict[str, list]:
    """Bitmaps of documents for each pair of ids, from links in the order of their documents.

    Plane 0 holds every document with the pair; plane k holds those whose
    number of further links has binary digit k - 1 set.
    """
    a, b, document, count = (np.concatenate(c) for c in zip(*parts, strict=True))
    order = np.argsort(a << 20 | b, kind="stable")
    a, b, document, count = a[order], b[order], document[order], count[order]
    out: dict[str, list] = {"a": [], "b": [], "plane": [], "bits": []}
    for plane in range(int(count.max(initial=1) - 1).bit_length() + 1):
        held = (count - 1) >> (plane - 1) & 1 == 1 if plane else count > 0
        ids_a, ids_b, places = a[held], b[held], document[held].astype("<u2").tobytes()
        start = np.flatnonzero(np.diff(ids_a << 20 | ids_b, prepend=-1))
        edges = [*(2 * start).tolist(), len(places)]
        out["a"] += ids_a[start].tolist()
        out["b"] += ids_b[start].tolist()
        out["plane"] += [plane] * len(start)
        out["bits"] += [_bitmap(places[s:e]) for s, e in zip(edges[:-1], edges[1:], strict=True)]
    return out


def _batch(schema: pa.Schema, size: int, columns: dict) -> pa.RecordBatch:
    """A batch of ``size`` rows; columns not given are null."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns
                                       else pa.nulls(size, f.type) for f in schema], schema=schema)


def index_links(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row for each document and one for each bitmap, written by the same pass over the texts."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_side(byte_file), piece_side(piece_file)
        chunk = TaskContext.get().partitionId() << 32
        for ids, texts in _chunks(batches):
            counts, links, place = [], [], 0
            for part in _slices(texts):
                made = Aligned(a, b, part)
                counts.append(made.counts())
                links.append(made.links(place))
                place += made.size
            schema = pa.schema([("doc_id", ids.type), ("chunk", pa.int64()), ("place", pa.int32()),
                                *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")],
                                ("groups_sha256", pa.string()), ("a", pa.int32()), ("b", pa.int32()),
                                ("plane", pa.int32()), ("bits", pa.binary())])
            yield _batch(schema, place, {name: np.concatenate([c[name] for c in counts]) for name in counts[0]}
                         | {"doc_id": ids, "chunk": np.full(place, chunk), "place": np.arange(place)})
            found = postings(links)
            size = len(found["a"])
            yield _batch(schema, size, found | {"chunk": np.full(size, chunk)})
            chunk += 1

    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"""doc_id {kind}, chunk long, place int, n_a long, n_b long,
        n_groups long, n_links long, groups_sha256 string, a int, b int, plane int, bits binary""")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of at most ``CHUNK_DOCS`` documents and, but for a longer one, ``CHUNK_CHARS`` characters."""
    ids, texts, chars = [], [], 0
    for batch in batches:
        kind = batch.column(0).type
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            text = text or ""
            if texts and (len(texts) == CHUNK_DOCS or chars + len(text) > CHUNK_CHARS):
                yield pa.array(ids, kind), texts
                ids, texts, chars = [], [], 0
            ids.append(doc_id)
            texts.append(text)
            chars += len(text)
    if texts:
        yield pa.array(ids, kind), texts


def _slices(texts: list[str]) -> Iterator[list[str]]:
    part, chars = [], 0
    for text in texts:
        if part and chars + len(text) > SLICE_CHARS:
            yield part
            part, chars = [], 0
        part.append(text)
        chars += len(text)
    yield part


def _set_bits() -> Column:
    size = F.octet_length("bits")
    return F.when(size < PLAIN, F.floor(size / 2)).otherwise(F.bitmap_count("bits"))


def _weight() -> Column:
    """Links that a document has for its bit in a plane."""
    return F.expr("shiftleft(1L, greatest(plane - 1, 0))")


def _scores(entries: pa.Table) -> pa.Table:
    """Sum of counts and best links of each document in one chunk, from the bitmaps that hold it."""
    sums, best = np.zeros(CHUNK_DOCS, np.int64), np.zeros(CHUNK_DOCS, np.int64)
    links, count = entries["weight"].to_numpy(), entries["documents"].to_numpy()
    top = links * entries["best"].to_numpy()
    bits = np.array(entries["bits"].to_pylist(), dtype=object)
    sizes = np.fromiter(map(len, bits), np.int64, len(bits))
    listed, plain = np.flatnonzero(sizes < PLAIN), np.flatnonzero(sizes >= PLAIN)
    found = [(np.repeat(listed, sizes[listed] // 2), np.frombuffer(b"".join(bits[listed]), "<u2"))]
    for part in np.array_split(plain, len(plain) // 4096 + 1):
        row, place = np.nonzero(np.unpackbits(np.frombuffer(b"".join(bits[part]), np.uint8)).reshape(-1, CHUNK_DOCS))
        found.append((part[row], place))
    for row, place in found:
        np.add.at(sums, place, (links * count)[row])
        np.add.at(best, place, top[row])
    place = np.flatnonzero(sums)
    return pa.table({"chunk": np.full(len(place), entries["chunk"][0].as_py()), "place": place.astype(np.int32),
                     "n_best": best[place], "count_sum": sums[place]})


def align_tokens(spark: SparkSession, docs: DataFrame, byte_file: str, piece_file: str) -> tuple[DataFrame, DataFrame]:
    """Each document's alignment, and all pairs of ids that are linked anywhere.

    Documents (``doc_id``; other columns are left out) come with their numbers
    of tokens, groups and links, ``n_best`` links to a partner that no other
    partner of the first tokenizer's id beats, ``count_sum`` over links of the
    documents that hold the pair, and ``groups_sha256``.  Null and empty texts,
    and texts that a tokenizer does not give back byte for byte, have zeros.
    Repeated ids and rows count as documents of their own.

    Pairs are ``a``, ``b``, ``documents``, ``links`` and ``best``.
    """
    index = settled(spark, index_links(docs, byte_file, piece_file))
    entries = index.where("bits is not null").select("chunk", "a", "b", _weight().alias("weight"), "plane", "bits")
    pairs = entries.groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, _set_bits()).otherwise(0)).alias("documents"),
        F.sum(_set_bits() * F.col("weight")).alias("links"))
    most = F.max("documents").over(Window.partitionBy("a"))
    pairs = settled(spark, pairs.withColumn("best", F.col("documents") == most))
    scores = (entries.drop("plane").join(pairs.drop("links"), ["a", "b"])
              .select("chunk", "weight", "bits", "documents", F.col("best").cast("long").alias("best"))
              .groupBy("chunk").applyInArrow(_scores, "chunk long, place int, n_best long, count_sum long"))
    rows = index.where("bits is null").join(scores, ["chunk", "place"], "left")
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *filled, "groups_sha256"), pairs


def run_token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of every document between a byte-level and a SentencePiece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents")
    return align_tokens(spark, docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")[0]
