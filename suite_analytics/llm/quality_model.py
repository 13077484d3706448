"""Quality scores of documents from a byte-level convolutional network in numpy.

The network reads UTF-8 bytes, so it needs no tokenizer and no language detection.
Every byte has a learned embedding; learned filters of eight bytes slide over the
text. A document is cut into overlapping chunks of 256 bytes that cover all of it.
Each filter is max-pooled over a chunk, a small dense layer turns the pooled values
into the chunk's logit, and the mean logit of all chunks gives the document's
probability of being good. The model is a few kilobytes and travels with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from suite_analytics.llm.arrays import text_slices

#: Chunks are two neighbouring blocks of this many bytes, so each overlaps the next by half.
BLOCK = 128
WIDTH, STRIDE, CHANNELS, FILTERS, HIDDEN = 8, 2, 4, 32, 16
#: Blocks filtered at once. A long text is read in such parts, so its filter responses never exist as a whole.
PART_BLOCKS = 1024
#: A longer text is learned from this many characters, in passages of 256 spread evenly over all of it.
LEARNED_CHARS = 1 << 15

Model = dict[str, np.ndarray]


def _windows(data: np.ndarray, model: Model) -> np.ndarray:
    """Filter responses at every second byte of a padded byte array."""
    embedded = model["embed"][data]
    at = np.lib.stride_tricks.sliding_window_view(embedded.reshape(-1), WIDTH * CHANNELS)[::STRIDE * CHANNELS]
    return at @ model["filters"]


def _dense(pooled: np.ndarray, model: Model) -> np.ndarray:
    hidden = np.maximum(pooled @ model["hidden"] + model["hidden_bias"], 0)
    return hidden @ model["out"] + model["out_bias"]


def document_logits(part, model: Model) -> np.ndarray:
    """Mean chunk logit of every text in a slice. An empty text is one chunk of padding."""
    lengths = np.diff(part.offsets)
    blocks = np.maximum(-(-lengths // BLOCK), 1)
    first = np.concatenate([[0], np.cumsum(blocks)])
    # Every text starts at a block of its own.
    data = np.zeros(first[-1] * BLOCK + WIDTH, np.uint8)
    for start, begin, end in zip(first * BLOCK, part.offsets[:-1], part.offsets[1:]):
        data[start:start + end - begin] = part.data[begin:end]
    pooled = np.empty((first[-1], FILTERS), np.float32)
    for block in range(0, first[-1], PART_BLOCKS):
        count = min(PART_BLOCKS, first[-1] - block)
        responses = _windows(data[block * BLOCK:(block + count) * BLOCK + WIDTH], model)[:count * BLOCK // STRIDE]
        pooled[block:block + count] = responses.reshape(count, BLOCK // STRIDE, FILTERS).max(1)
    # The filters at the end of a text see zero bytes after it, not the next text.
    ends = np.zeros((len(blocks), BLOCK + WIDTH), np.uint8)
    ends[:, :BLOCK] = data[:-WIDTH].reshape(-1, BLOCK)[first[1:] - 1]
    responses = _windows(np.append(ends, np.zeros(WIDTH, np.uint8)), model)[:ends.size // STRIDE]
    pooled[first[1:] - 1] = responses.reshape(len(blocks), -1, FILTERS)[:, :BLOCK // STRIDE].max(1)
    last = np.zeros(first[-1], bool)
    last[first[1:] - 1] = True
    following = np.where(last[:, None], pooled, np.concatenate([pooled[1:], pooled[-1:]]))
    logits = _dense(np.maximum(pooled, following), model)
    # The last block starts no chunk of its own unless it is the only one.
    counts = ~last | (np.repeat(blocks, blocks) == 1)
    return np.add.reduceat(np.where(counts, logits, 0), first[:-1]) / np.add.reduceat(counts.astype(np.int64), first[:-1])


def fit(texts: list[str], good: np.ndarray, steps: int = 2500, batch: int = 64, seed: int = 11) -> Model:
    """Train on chunks drawn from all over the texts, as many of good as of bad ones, with Adam.

    ``good`` is 1 or 0 per text. Without texts, or with one kind only, the model still
    trains and scores everything alike.
    """
    rng = np.random.default_rng(seed)
    shapes = {"embed": (256, CHANNELS), "filters": (WIDTH * CHANNELS, FILTERS), "hidden": (FILTERS, HIDDEN), "out": (HIDDEN,)}
    model = {k: rng.normal(0, 0.5 if k == "embed" else (2 / s[0]) ** 0.5, s).astype(np.float32) for k, s in shapes.items()}
    model |= {"hidden_bias": np.zeros(HIDDEN, np.float32), "out_bias": np.zeros((), np.float32)}
    coded = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    kinds = [np.flatnonzero(good == v) for v in (0, 1)]
    kinds = [k for k in kinds if len(k)]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    size = 2 * BLOCK
    for step in range(1, steps + 1 if kinds else 1):
        rows = np.concatenate([rng.choice(k, batch // len(kinds)) for k in kinds])
        data = np.zeros((len(rows), size + WIDTH), np.uint8)
        for i, r in enumerate(rows):
            begin = BLOCK * rng.integers(0, max(-(-len(coded[r]) // BLOCK) - 1, 1))
            chunk = coded[r][begin:begin + size + WIDTH]
            data[i, :len(chunk)] = chunk
        patches = model["embed"][data].reshape(len(rows), -1)
        patches = np.lib.stride_tricks.sliding_window_view(patches, WIDTH * CHANNELS, 1)[:, :size * CHANNELS:STRIDE * CHANNELS]
        responses = patches @ model["filters"]
        at = responses.argmax(1)
        pooled = np.take_along_axis(responses, at[:, None], 1)[:, 0]
        hidden = pooled @ model["hidden"] + model["hidden_bias"]
        active = np.maximum(hidden, 0)
        logit = active @ model["out"] + model["out_bias"]
        error = ((1 / (1 + np.exp(-logit)) - good[rows]) / len(rows)).astype(np.float32)

        to_hidden = error[:, None] * model["out"] * (hidden > 0)
        to_pooled = to_hidden @ model["hidden"].T
        best = patches[np.arange(len(rows))[:, None], at]
        to_bytes = (to_pooled[:, :, None] * model["filters"].T).reshape(-1, CHANNELS)
        read = data[np.arange(len(rows))[:, None, None], (at * STRIDE)[:, :, None] + np.arange(WIDTH)].reshape(-1)
        slopes = {
            "embed": np.stack([np.bincount(read, to_bytes[:, c], 256) for c in range(CHANNELS)], 1),
            "filters": np.einsum("bf,bfw->wf", to_pooled, best), "hidden": pooled.T @ to_hidden, "hidden_bias": to_hidden.sum(0),
            "out": active.T @ error, "out_bias": error.sum(),
        }
        rate = 0.01 * (1 - step / (steps + 1))
        for k, slope in slopes.items():
            slope = slope + 1e-4 * model[k]
            first, second = moments[k] = (0.9 * moments[k][0] + 0.1 * slope, 0.999 * moments[k][1] + 0.001 * slope**2)
            change = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            model[k] = (model[k] - change).astype(np.float32)
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, max_per_label: int = 2000) -> Model:
    """Fit the network on at most ``max_per_label`` documents of each label.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is no label). The sample
    is the rows with the smallest hash of their id, so it is the same on every run. Only
    these rows reach the driver, each with at most ``LEARNED_CHARS`` characters.
    """
    chosen = None
    for value in (0, 1):
        rows = labels.where(F.col("quality") == value).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_label)
        chosen = rows if chosen is None else chosen.union(rows)
    passages, length = LEARNED_CHARS // 256, F.length("text").cast("long")
    spread = F.transform(F.sequence(F.lit(0), F.lit(passages - 1)), lambda i: F.substring(
        F.col("text"), (F.lit(1) + F.floor(i * (length - 256) / (passages - 1))).cast("int"), F.lit(256)))
    learned = F.when(length <= LEARNED_CHARS, F.col("text")).otherwise(F.array_join(spread, ""))
    # The sample is bounded by its two limits, so it can be sent to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null") \
        .select("doc_id", learned.alias("text"), "quality").toPandas().sort_values(["doc_id", "text"])
    return fit(sample["text"].tolist(), sample["quality"].to_numpy())


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column ``score``, the probability that the whole ``text`` is good.

    Only the text is read. Null and empty texts score as padding does. Rows and other
    columns stay as they are; a column already called ``score`` is replaced.
    """
    docs = docs.drop("score")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = [document_logits(part, model) for part in text_slices(batch.column(at), 1 << 17)]
            scores = 1 / (1 + np.exp(-np.concatenate([np.zeros(0), *logits])))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add("score", "double"))
