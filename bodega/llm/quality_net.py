"""Byte-level convolutional quality classifier, trained and run in numpy.

A text is read as UTF-8 bytes in overlapping chunks that cover all of it.
Learned filters slide over every chunk, each keeps its strongest response
there, and the largest, mean and smallest response over the chunks are
combined into one probability.  The smallest and mean responses expose text
that repeats itself: a monotonous chunk excites few filters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.llm.tables import held_out, read_table, training_rows, with_made_columns

CHUNK, STRIDE, WIDTH = 256, 192, 8
EMBED, FILTERS, HIDDEN = 4, 24, 16
GROUP = 128  # chunks convolved at a time


def chunk_bytes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks of all texts, and for each text the index of its first one.

    Byte 0 pads; real bytes are capped at 255 after adding one, which only
    merges two values that UTF-8 never uses.  An empty text is one padded chunk.
    """
    starts, owner_first, parts, at = [], [], [], 0
    for text in texts:
        raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        own = np.zeros(max(len(raw), CHUNK) + WIDTH - 1, np.uint8)
        own[:len(raw)] = np.minimum(raw, 254) + 1
        last = max(len(raw) - CHUNK, 0)
        owner_first.append(len(starts))
        starts.extend(range(at, at + last, STRIDE))
        starts.append(at + last)
        parts.append(own)
        at += len(own)
    joined = np.concatenate(parts)
    windows = np.lib.stride_tricks.sliding_window_view(joined, CHUNK + WIDTH - 1)
    return windows[np.array(starts)], np.array(owner_first)


class ByteNet:
    """Weights of the network with its forward pass and one training step."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
        self.w = {"embed": normal(256, EMBED), "conv": normal(WIDTH * EMBED, FILTERS) * 0.18,
                  "bias": np.zeros(FILTERS, np.float32),
                  "mix": normal(3 * FILTERS, HIDDEN) * 0.12, "mix_bias": np.zeros(HIDDEN, np.float32),
                  "out": normal(HIDDEN) * 0.25, "out_bias": np.zeros(1, np.float32)}
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}
        self.steps = 0

    def responses(self, chunks: np.ndarray, where: bool = False):
        """Strongest response of each filter in each chunk, and where it was."""
        best, at = [], []
        for k in range(0, len(chunks), GROUP):
            embedded = self.w["embed"][chunks[k:k + GROUP]]
            columns = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH, axis=1)
            flat = columns.transpose(0, 1, 3, 2).reshape(-1, WIDTH * EMBED)
            out = (flat @ self.w["conv"]).reshape(-1, CHUNK, FILTERS)
            if where:
                at.append(out.argmax(1))
                best.append(np.take_along_axis(out, at[-1][:, None], 1)[:, 0])
            else:
                best.append(out.max(1))
        best = np.tanh(np.concatenate(best) * 0.5 + self.w["bias"])
        return (best, np.concatenate(at)) if where else best

    def combine(self, best: np.ndarray, first: np.ndarray):
        counts = np.diff(np.append(first, len(best)))[:, None].astype(np.float32)
        pooled = np.hstack([np.maximum.reduceat(best, first), np.add.reduceat(best, first) / counts,
                            np.minimum.reduceat(best, first)])
        hidden = np.tanh(pooled @ self.w["mix"] + self.w["mix_bias"])
        score = 1 / (1 + np.exp(-(hidden @ self.w["out"] + self.w["out_bias"])))
        return pooled, hidden, score

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality for each whole text."""
        chunks, first = chunk_bytes(texts)
        return self.combine(self.responses(chunks), first)[2].astype(np.float64)

    def learn(self, texts: list[str], labels: np.ndarray, rate: float) -> float:
        """One Adam step; only the winning position of a filter gets a gradient.

        Returns the mean absolute error before the step.
        """
        chunks, first = chunk_bytes(texts)
        best, at = self.responses(chunks, where=True)
        pooled, hidden, score = self.combine(best, first)
        owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(best))))
        error = ((score - labels) / len(labels)).astype(np.float32)
        grad = {"out": hidden.T @ error, "out_bias": error.sum(keepdims=True)}
        back = np.outer(error, self.w["out"]) * (1 - hidden**2)
        grad["mix"], grad["mix_bias"] = pooled.T @ back, back.sum(0)
        high, mean, low = np.split(back @ self.w["mix"].T, 3, axis=1)
        counts = np.bincount(owner)[:, None]
        top, _, bottom = np.split(pooled, 3, axis=1)
        flow = ((mean / counts)[owner] + high[owner] * (best == top[owner])
                + low[owner] * (best == bottom[owner])) * (1 - best**2)
        grad["bias"] = flow.sum(0)
        flow = (flow * 0.5).astype(np.float32)
        seen = chunks[np.arange(len(chunks))[:, None, None], at[:, :, None] + np.arange(WIDTH)]
        patches = self.w["embed"][seen].reshape(len(chunks), FILTERS, WIDTH * EMBED)
        grad["conv"] = np.einsum("nf,nfk->kf", flow, patches)
        spread = (flow[:, :, None] * self.w["conv"].T).reshape(-1, EMBED)
        grad["embed"] = np.stack([np.bincount(seen.ravel(), spread[:, e], 256) for e in range(EMBED)], 1)
        self.steps += 1
        for k, g in grad.items():
            m, v = self.moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            self.w[k] -= (rate * (m / (1 - 0.9**self.steps))
                          / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-7)).astype(np.float32)
        return float(np.abs(score - labels).mean())


def train(texts: list[str], labels: np.ndarray, steps: int = 700, batch: int = 24,
          seed: int = 7) -> ByteNet:
    """Fit on whole texts in shuffled batches with a falling step size.

    Ends after ``steps`` batches, or once a whole pass is all but free of error.
    """
    net, rng, error = ByteNet(seed), np.random.default_rng(seed), 1.0
    while net.steps < steps and error > 0.003:
        error = float(np.mean([
            net.learn([texts[i] for i in rows], labels[rows], 0.01 * max(0.05, 1 - net.steps / steps))
            for rows in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch))]))
    return net


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame,
                  max_training_rows: int = 3000) -> DataFrame:
    """All columns of ``docs`` plus ``quality_score``, one row per input row.

    At most about ``max_training_rows`` labelled texts outside the held-out
    fifth are fitted, on the driver; scoring runs in the tasks over whole
    texts.  Null texts are scored as empty ones.  Without any label every
    score is 1, so nothing is rejected.  An input column that is itself named
    ``quality_score`` is replaced.
    """
    sample = training_rows(docs, labels, "quality", max_training_rows).toPandas()
    sample = sample.sort_values(["doc_id", "text"], ignore_index=True)
    net = train(list(sample["text"]), sample["label"].to_numpy(np.float32)) if len(sample) else None
    rest = docs.drop("quality_score")

    def scored(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        scores = np.ones(batch.num_rows)
        if net is not None:
            texts = batch.column("text").to_pylist()
            for k in range(0, len(texts), 64):
                scores[k:k + 64] = net.score(texts[k:k + 64])
        return {"quality_score": pa.array(scores, pa.float64())}

    return with_made_columns(rest, "quality_score double", scored)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(spark, docs, read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
