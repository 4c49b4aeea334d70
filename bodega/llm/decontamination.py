"""Find documents that contain benchmark items, exactly or with small edits.

Comparing windows by edit distance is turned into comparing symbols at fixed
places: a random walk through a text (the CGK embedding, shared by all texts)
maps a small edit distance to few differing places.  Windows of each item's
size that agree with the item on some of the repeatedly sampled places are
then checked by exact edit distance.  Windows that share fewer short
character sequences with the items than edited copies do are skipped first.
Items too short for windows are searched word for word.
"""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.llm.tables import read_table, with_made_columns

GRAM = 8
AT_ONCE = 3_000_000  # characters
STEPS = 1.5  # length of the random walk, in lengths of the window
SAMPLED, WALKS, MOST_TABLES = 5, 3, 256
ANY = 255  # a slot of the table of known sequences that several of them share
#: First and last character of scripts written without spaces between words.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF),
            (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]
MIX = np.uint64(0x9E3779B97F4A7C15)


def normalized(text: str | None) -> str:
    """Lower case, single spaces, no outer space."""
    return " ".join((text or "").lower().split())


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def symbols(text: str) -> np.ndarray:
    """One byte for each character; only its low bits, enough to sample and filter by."""
    return (codes(text) & 0xFF).astype(np.uint8)


def word_characters() -> np.ndarray:
    """For each character, whether it forms words with its neighbours."""
    joins = np.array([chr(i).isalnum() for i in range(0x110000)])
    for first, last in UNSPACED:
        joins[first:last + 1] = False
    return joins


def grams(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 22-bit slot and a mark from 1 to 254 for the ``GRAM`` symbols from each place on."""
    value = text.astype(np.uint64)
    for reach in (1, 2, 4):
        value = value[:-reach] * MIX + (value[reach:] ^ (value[reach:] >> np.uint64(29)))
    value = value * MIX
    return value >> np.uint64(42), ((value >> np.uint64(20)) % np.uint64(254) + np.uint64(1)).astype(np.uint8)


def edit_distance_within(item: str, text: str, limit: int) -> bool:
    """Whether some part of ``text`` is within ``limit`` edits of ``item`` (bit-parallel)."""
    places: dict[str, int] = defaultdict(int)
    for i, ch in enumerate(item):
        places[ch] |= 1 << i
    mask, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = mask, 0, len(item)
    for ch in text:
        eq = places.get(ch, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        right, left = down | ~(diagonal | up) & mask, up & diagonal
        if right & top:
            score += 1
        elif left & top:
            score -= 1
        right, left = (right << 1) & mask, (left << 1) & mask
        up, down = left | ~(diagonal | right) & mask, right & diagonal
        if score <= limit:
            return True
    return False


class ItemIndex:
    """Benchmark items prepared for search; small enough to send to every task.

    ``max_edits`` is the allowed edit distance as a share of an item's length.
    How many sequences a window must share with the items, and how many tables
    are sampled, is set from the items themselves: copies with as many edits
    as allowed, in stretches of up to a word, must be found with probability
    ``recall``.  Where ``MOST_TABLES`` are too few, each samples fewer places.
    """

    def __init__(self, items: list[tuple[int, str]], max_edits: float = 0.15, recall: float = 0.95,
                 seed: int = 11) -> None:
        clean = [(i, normalized(t)) for i, t in items]
        self.items = [(i, t) for i, t in clean if len(t) >= 2 * GRAM]
        self.short: dict[str, list[int]] = defaultdict(list)
        for i, t in clean:
            if 0 < len(t) < 2 * GRAM:
                self.short[t].append(i)
        self.joins = word_characters()
        self.max_edits, self.groups = max_edits, []
        rng = np.random.default_rng(seed)
        longest = max((len(t) for _, t in self.items), default=1)
        self.steps = rng.integers(0, 2, (WALKS, int(STEPS * longest * 1.1) + 2, 256)).astype(np.uint8)
        self.known = np.zeros(1 << 22, np.uint8)
        coded = [symbols(t) for _, t in self.items]
        self.own = [frozenset(grams(c)[0].tolist()) for c in coded]
        for c in coded:
            slots, marks = grams(c)
            old = self.known[slots]
            self.known[slots] = np.where((old == 0) | (old == marks), marks, ANY)
        order = sorted(range(len(coded)), key=lambda k: len(coded[k]))
        while order:
            shortest = len(coded[order[0]])
            members = [k for k in order if len(coded[k]) <= 1.25 * shortest]
            order = order[len(members):]
            trials = [coded[members[i % len(members)]] for i in range(200)]
            copies = [self._edited(t, rng) for t in trials]
            shared = [len({*grams(t)[0].tolist()} & {*grams(c)[0].tolist()}) / len(t)
                      for t, c in zip(trials, copies, strict=True)]
            least = max(1, int(np.quantile(shared, 0.01) * shortest))
            places = self._places(trials, copies, shortest, recall, rng)
            found: dict[int, list[int]] = defaultdict(list)
            for k, keys in zip(members, self._keys_of([coded[k] for k in members], places), strict=True):
                for key in keys.tolist():
                    found[key].append(k)
            self.groups.append((least, len(coded[members[-1]]), places, dict(found),
                                np.array(sorted(found), np.uint64)))

    def _edited(self, item: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """A copy with as many edits as allowed, in stretches of up to eight characters."""
        copy, left = item.copy(), int(self.max_edits * len(item))
        while left:
            size = int(rng.integers(1, min(8, left) + 1))
            at = int(rng.integers(len(copy) - size + 1))
            new = rng.choice(item, int(rng.integers(size + 1)))
            copy, left = np.concatenate([copy[:at], new, copy[at + size:]]), left - size
        return copy

    def _places(self, items: list[np.ndarray], copies: list[np.ndarray], shortest: int, recall: float,
                rng: np.random.Generator) -> np.ndarray:
        """The sampled steps of each table, one row for each; table t follows walk t modulo ``WALKS``."""
        for sampled in range(SAMPLED, 0, -1):
            # each table samples its own first part of the walk: edits further on can't disturb it
            parts = STEPS * shortest * np.linspace(0.1, 1, MOST_TABLES)[:, None]
            places = rng.permutation((rng.random((MOST_TABLES, sampled)) * parts).astype(np.int64))
            met = self._keys_of(items, places) == self._keys_of(copies, places)
            reached = np.maximum.accumulate(met, axis=1).mean(0) >= recall
            if reached.any():
                return places[:int(np.argmax(reached)) + 1]
        return places

    def is_known(self, slots: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Whether some item holds the sequences with these slots and marks."""
        held = self.known[slots]
        return (held == marks) | (held == ANY)

    def keys(self, buffer: np.ndarray, starts: np.ndarray, places: np.ndarray) -> np.ndarray:
        """One key per start and table, from the symbols that its walk meets at ``places``.

        A walk moves on by a random bit that depends on its step and the
        symbol it sees, so equal stretches fall into step again after an edit.
        """
        value = np.repeat(np.arange(len(places), dtype=np.uint64)[:, None], len(starts), 1)
        for walk in range(min(WALKS, len(places))):
            own = places[walk::WALKS]
            wanted = np.unique(own)
            at, met = starts.copy(), np.zeros((len(wanted), len(starts)), np.uint8)
            row = 0
            for step in range(int(wanted[-1]) + 1):
                now = buffer[np.minimum(at, len(buffer) - 1)]
                if wanted[row] == step:
                    met[row] = now
                    row += 1
                at += self.steps[walk, step][now]
            for column in np.searchsorted(wanted, own).T:
                value[walk::WALKS] = value[walk::WALKS] * np.uint64(257) + met[column]
        return value.T

    def _keys_of(self, texts: list[np.ndarray], places: np.ndarray) -> np.ndarray:
        gap = np.zeros(max(map(len, texts)), np.uint8)
        starts = np.cumsum([0] + [len(t) + len(gap) for t in texts])[:-1]
        return self.keys(np.concatenate([x for t in texts for x in (t, gap)]), starts, places)

    def find_short(self, texts: list[str], found: list[set[int]]) -> None:
        """Add the short items that stand in a text word for word, not inside longer words."""
        words = ahocorasick.Automaton()
        for item in self.short:
            words.add_word(item, item)
        words.make_automaton()
        for text, ids in zip(texts, found, strict=True):
            for last, item in words.iter(text):
                first = last + 1 - len(item)
                if not any(0 < cut < len(text) and self.joins[ord(text[cut - 1])] and self.joins[ord(text[cut])]
                           for cut in (first, last + 1)):
                    ids.update(self.short[item])

    def search(self, texts: list[str | None]) -> list[list[int]]:
        """For each whole text the sorted ids of the items in it."""
        clean = [normalized(t) for t in texts]
        found: list[set[int]] = [set() for _ in texts]
        if self.short:
            self.find_short(clean, found)
        if not self.items:
            return [sorted(x) for x in found]
        gap = "\x00" * GRAM
        joined = gap.join(clean) + gap * (1 + max(len(t) for _, t in self.items) * 2 // GRAM)
        bounds = np.cumsum([0] + [len(t) + GRAM for t in clean])
        letters = codes(joined)
        buffer, joins = (letters & 0xFF).astype(np.uint8), self.joins[letters]
        slots, marks = grams(buffer)
        hits = np.concatenate([[0], np.cumsum(self.is_known(slots, marks), dtype=np.int32)])
        starts = np.flatnonzero(np.concatenate([[True], ~(joins[:-1] & joins[1:])]) & (letters != 0) & (letters != 32))
        for least, long, places, table, keys in self.groups:
            shared = hits[np.minimum(starts + long, len(hits) - 1)] - hits[starts]
            near = starts[shared >= least]
            for a in range(0, len(near), 5_000):
                block = near[a:a + 5_000]
                own = self.keys(buffer, block, places)
                at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                rows, columns = np.nonzero(keys[at] == own)
                pairs = {(int(block[r]), k) for r, c in zip(rows, columns, strict=True)
                         for k in table[int(own[r, c])]}
                seen, window = -1, frozenset()
                for start, k in sorted(pairs):
                    if start != seen:
                        seen, window = start, frozenset(slots[start:start + int(long * (1 + self.max_edits))].tolist())
                    if len(self.own[k] & window) < least:
                        continue
                    doc = int(np.searchsorted(bounds, start, side="right")) - 1
                    item_id, item = self.items[k]
                    limit = int(self.max_edits * len(item))
                    if item_id not in found[doc] and edit_distance_within(
                            item, joined[max(bounds[doc], start - limit):
                                         min(bounds[doc + 1] - GRAM, start + len(item) + limit)], limit):
                        found[doc].add(item_id)
        return [sorted(x) for x in found]


def find_items(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.15, recall: float = 0.95,
               block_items: int = 5000) -> DataFrame:
    """All columns of ``docs`` plus ``benchmark_items``, the ids of the items each text holds.

    Items go to the tasks in blocks of ``block_items``, one pass over the texts
    for each block, so what is broadcast stays bounded for any benchmark.
    Null and empty texts hold no items and empty items are in no text.  Items
    of under 16 characters count only where they stand unchanged, word for
    word; an item listed twice counts once.  An input
    column named ``benchmark_items`` is replaced.
    """
    out = docs.drop("benchmark_items").withColumn("benchmark_items", F.array().cast("array<bigint>"))

    def marked(frame: DataFrame, block: list[tuple[int, str]]) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(ItemIndex(block, max_edits, recall))

        def searched(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            texts, found, first = batch.column("text").to_pylist(), [], 0
            ends = np.cumsum([len(t or "") for t in texts])
            while first < len(texts):  # so many texts at once that numpy works on long arrays, in bounded memory
                done = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, done + AT_ONCE)))
                found += sent.value.search(texts[first:last])
                first = last
            return {"benchmark_items": pa.array(
                [sorted({*old, *new}) for old, new in zip(batch.column("benchmark_items").to_pylist(), found, strict=True)],
                pa.list_(pa.int64()))}

        return with_made_columns(frame, "benchmark_items array<bigint>", searched)

    block: list[tuple[int, str]] = []
    for row in benchmark.where("item_id is not null and text is not null").select(
            F.col("item_id").cast("bigint"), "text").distinct().toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == block_items:
            out, block = marked(out, sorted(block)), []
    return marked(out, sorted(block)) if block else out


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", (F.size("benchmark_items") > 0).alias("contaminated"), "benchmark_items")
