"""A text classifier on averaged vectors of hashed character n-grams, trained by gradient descent in numpy.

Each character n-gram of a word has a vector, shared by all n-grams that hash alike. A text is the weighted
average of its n-grams' vectors, which a linear softmax turns into class probabilities. As words are only
their n-grams, an unseen spelling still has most of a known word's vectors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.corpus import ArrowSink, arrow_rows

#: n-grams lie within a word, whose ends count as a character.
SIZES = (2, 3, 4)


def buckets(text: str, bits: int, sizes: tuple[int, ...] = SIZES) -> np.ndarray:
    """The bucket (below ``2 ** bits``) of every character n-gram of every word of a lower-cased text."""
    points = np.frombuffer((" " + " ".join(text.lower().split()) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    space, hashed, found = points == 32, points.astype(np.uint32), []
    crossing = np.zeros(len(points), bool)
    for n in range(2, max(sizes) + 1):
        if len(points) < n:
            break
        # An n-gram is its (n-1)-gram and one more character; inner spaces would join two words.
        hashed = (hashed[:-1] * np.uint32(0x01000193)) ^ (points[n - 1:] * np.uint32(0x9E3779B1))
        crossing = crossing[:-1] | space[n - 2:-1] if n > 2 else crossing[:-1]
        if n in sizes:
            own = hashed[~crossing]
            own = (own ^ own >> np.uint32(15)) * np.uint32(0x85EBCA6B)
            found.append(own >> np.uint32(32 - bits))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def bag(text: str, bits: int, sizes: tuple[int, ...] = SIZES) -> np.ndarray:
    """How often each bucket occurs in a text."""
    return np.bincount(buckets(text, bits, sizes), minlength=1 << bits).astype(np.float32)


class Bags:
    """Bags of many texts, held as the buckets that occur and their counts."""

    def __init__(self, found: list[np.ndarray], bits: int):
        self.found, self.size = found, 1 << bits

    def __len__(self) -> int:
        return len(self.found)

    def dense(self, rows: np.ndarray) -> np.ndarray:
        """The count of every bucket, for the texts numbered ``rows``."""
        counts = np.zeros((len(rows), self.size), np.float32)
        for own, row in zip(counts, rows, strict=True):
            there, counted = self.found[row]
            own[there] = counted
        return counts

    def texts_with(self, rows: np.ndarray) -> np.ndarray:
        """How many of the texts numbered ``rows`` have each bucket."""
        seen = np.zeros(self.size, np.int64)
        for row in rows:
            seen[self.found[row][0]] += 1
        return seen


@dataclass
class SubwordModel:
    """Class scores of each bucket (its vector times the softmax's weights), ready to be summed over a text."""

    classes: list
    bits: int
    sizes: tuple[int, ...]
    scores: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0

    def probabilities(self, text: str) -> np.ndarray:
        return self.of_bag(bag(text, self.bits, self.sizes))

    def of_bag(self, counts: np.ndarray) -> np.ndarray:
        weighed = counts * self.weights
        logits = (weighed @ self.scores / max(float(weighed.sum()), 1e-9) + self.bias).astype(np.float64)
        powers = np.exp(self.sharpness * (logits - logits.max()))
        return powers / powers.sum()


def fit(bags: Bags, train: np.ndarray, labels: np.ndarray, classes: list, bits: int, sizes: tuple[int, ...] = SIZES,
        dims: int = 16, epochs: int = 30, batch: int = 32, rate: float = 0.05, weights: np.ndarray | None = None,
        decay: float = 0.0, class_weight: np.ndarray | None = None, seed: int = 0) -> SubwordModel:
    """Train vectors and softmax together on the texts numbered ``train``, by their bags and class numbers."""
    random = np.random.default_rng(seed)
    weights = np.ones(1 << bits, np.float32) if weights is None else weights.astype(np.float32)
    vectors = random.normal(0, 0.1, (1 << bits, dims)).astype(np.float32)
    softmax = random.normal(0, 0.1, (dims, len(classes))).astype(np.float32)
    bias = np.zeros(len(classes), np.float32)
    cost = np.ones(len(classes), np.float32) if class_weight is None else class_weight.astype(np.float32)
    # Steps are scaled by each parameter's own past gradients, as buckets differ much in how often they occur.
    past = [np.full_like(x, 1e-8) for x in (vectors, softmax, bias)]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = train[random.permutation(len(train))]
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            x, y = bags.dense(rows) * weights, labels[rows]
            x /= np.maximum(x.sum(1, keepdims=True), 1e-9)
            hidden = x @ vectors
            logits = hidden @ softmax + bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(rows)), y] -= 1
            error *= cost[y][:, None] / len(rows)
            slopes = (x.T @ (error @ softmax.T) + decay * vectors, hidden.T @ error + decay * softmax, error.sum(0))
            for value, slope, squares in zip((vectors, softmax, bias), slopes, past, strict=True):
                squares += slope * slope
                value -= step * slope / np.sqrt(squares)
    return SubwordModel(classes, bits, sizes, vectors @ softmax, bias, weights)


@dataclass
class Sample:
    """Bags and class numbers of labelled texts, and by class the share of its texts that was taken."""

    bags: Bags
    labels: np.ndarray
    classes: list
    shares: np.ndarray

    def split(self, part: float = 0.2) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers to train on and to calibrate with; rows come in no order that matters."""
        last = int(len(self.labels) * (1 - part))
        return np.arange(last), np.arange(last, len(self.labels))


def sample_labelled(texts: DataFrame, labels: DataFrame, per_class: int, bits: int,
                    sizes: tuple[int, ...] = SIZES) -> Sample:
    """Bags of about ``per_class`` texts of each class, from ``doc_id``, ``text`` and ``doc_id``, ``label``.

    Ids are picked by a hash, so reruns pick the same. The picked ids, of which there are ``per_class`` a
    class at most, are sent to all tasks; only their texts are read in full, and only bags reach the
    driver: at most 4 bytes for each bucket of each text. Null ids, texts and labels are left out.
    """
    known = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
    counts = dict(sorted((r["label"], r["count"]) for r in known.groupBy("label").count().collect()))
    classes = list(counts)
    shares = np.array([min(1.0, per_class / n) for n in counts.values()])
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    picked = F.lit(False)
    for label, share in zip(classes, shares, strict=True):
        picked = picked | ((F.col("label") == F.lit(label)) & (place <= int(share * (2**63 - 1024))))
    chosen = known.where(picked).groupBy("doc_id").agg(F.max("label").alias("label"))
    schema = pa.schema([("label", pa.int32()), ("place", pa.int64()), ("bag", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {label: k for k, label in enumerate(classes)}
        for batch in batches:
            out = ArrowSink(schema)
            for text, label, place in arrow_rows(iter([batch]), "text", "label", "place"):
                counted = np.bincount(buckets(text, bits, sizes), minlength=1 << bits)
                there = np.flatnonzero(counted)
                own = np.stack([there, np.minimum(counted[there], 65_535)]).astype(np.uint16)
                out.add(number[label], place, zlib.compress(own.tobytes(), 1))
            yield out.take()

    rows = (texts.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
            .select("text", "label", F.xxhash64("doc_id", "text").alias("place"))
            .mapInArrow(pack, "label int, place long, bag binary").collect())
    rows.sort(key=lambda r: (r["place"], r["label"]))
    found = [np.frombuffer(zlib.decompress(r["bag"]), np.uint16).reshape(2, -1) for r in rows]
    return Sample(Bags(found, bits), np.array([r["label"] for r in rows], np.int64), classes, shares)
