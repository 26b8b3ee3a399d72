"""Language identification by sparse multinomial logistic regression.

Features are hashed character n-grams, weighted by term frequency and inverse document
frequency. The weights are trained one text at a time by the follow-the-regularised-
leader rule with an elastic-net penalty, which keeps most of them at zero, and a
temperature fitted on texts set aside makes the scores probabilities.

The document frequencies cover all labelled texts. The classifier itself is fitted on a
sample of at most ``sample_rows`` of them, in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINS = 1 << 16
LONGEST_GRAM = 3
SCALE = 16.0  # brings the length of a text's feature vector near one
PIECE = 1 << 20  # characters that are turned to features at a time
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def gram_bins(text: str) -> Iterator[np.ndarray]:
    """The bins of all character n-grams of the whole text, a stretch at a time."""
    text = f" {text.lower()} "
    for at in range(0, len(text), PIECE):
        codes = np.frombuffer(text[at : at + PIECE + LONGEST_GRAM - 1].encode("utf-32-le", "surrogatepass"), "<u4")
        mixed = np.zeros(len(codes), np.uint32)
        for n in range(1, LONGEST_GRAM + 1):
            # The grams that start in this stretch, the last ones reaching into the next.
            mixed = (mixed[: len(codes) - n + 1] * np.uint32(0x01000193)) ^ (codes[n - 1 :] + np.uint32(n)) * np.uint32(0x9E3779B1)
            yield (mixed[:PIECE] >> np.uint32(16)).astype(np.int64)


def document_frequencies(labelled: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bin occurs, and how many texts there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(BINS + 1, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen = np.zeros(BINS + 1, bool)
                seen[BINS] = True  # counts the texts
                for bins in gram_bins(text.as_py()):
                    seen[bins] = True
                counts += seen
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bin", "n"])

    summed = labelled.select("text").mapInArrow(run, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))
    counts = np.zeros(BINS + 1, np.int64)
    for row in summed.collect():  # one row per bin at most
        counts[row.bin] = row.n
    return counts[:BINS], int(counts[BINS])


def features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bins that occur in a text and their TF-IDF values."""
    counts = sum(np.bincount(bins, minlength=BINS) for bins in gram_bins(text))
    found = np.flatnonzero(counts)
    return found, SCALE * counts[found] / counts.sum() * idf[found]


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    texts: list[str], labels: list[int], classes: int, idf: np.ndarray,
    epochs: int = 3, alpha: float = 1.0, beta: float = 0.1, l1: float = 1e-3, l2: float = 1e-3,
) -> tuple[np.ndarray, float]:
    """Weights (bins by classes) and temperature. Every fifth text is set aside for the
    temperature; fewer than ten texts leave it at one."""
    rows = [features(t, idf) for t in texts]
    aside = set(range(0, len(rows), 5)) if len(rows) >= 10 else set()
    z, n = np.zeros((BINS, classes)), np.zeros((BINS, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = z[at]
        return np.where(np.abs(pull) <= l1, 0.0, -(pull - np.sign(pull) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)).tolist():
            if i in aside:
                continue
            at, x = rows[i]
            w = weights(at)
            error = _softmax(x @ w)
            error[labels[i]] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(slice(None))
    if not aside:
        return w, 1.0
    logits = np.array([rows[i][1] @ w[rows[i][0]] for i in sorted(aside)])
    truth = np.array([labels[i] for i in sorted(aside)])
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    return w, float(min(np.geomspace(0.05, 20, 200), key=loss))


def fit(labelled: DataFrame, sample_rows: int = 4000) -> tuple[list[str], np.ndarray, float]:
    """Languages, weights by bin (document frequencies included) and temperature from
    ``labelled`` (doc_id, text, lang), of which rows without text or lang are left out.
    Equal rows count once in the sample; a missing or repeated doc_id makes no difference."""
    usable = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts, total = document_frequencies(usable)
    idf = np.log((1 + total) / (1 + counts)) + 0.1  # a gram in every text still counts a little
    # Hashes of rows are drawn first, so that only the texts of the sample are moved.
    hashed = usable.select(F.xxhash64("doc_id", "text", "lang").alias("key"), "text", "lang")
    drawn = hashed.select("key").distinct().orderBy("key").limit(sample_rows)
    sample = hashed.join(F.broadcast(drawn), "key", "left_semi").distinct().withColumn("one", F.lit(0))

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("key", "ascending"), ("lang", "ascending")])
        langs = sorted(set(rows["lang"].to_pylist()))
        w, t = train(rows["text"].to_pylist(), [langs.index(x) for x in rows["lang"].to_pylist()], len(langs), idf)
        table = (w * idf[:, None] * SCALE).astype("<f4")
        return pa.table({"langs": pa.array([langs], pa.list_(pa.string())), "weights": pa.array([table.tobytes()]), "temperature": [t]})

    model = sample.groupBy("one").applyInArrow(run, "langs array<string>, weights binary, temperature double").collect()
    if not model:
        return [], np.zeros((BINS, 0), "<f4"), 1.0
    return model[0].langs, np.frombuffer(model[0].weights, "<f4").reshape(BINS, -1), model[0].temperature


def identify(docs: DataFrame, labelled: DataFrame, sample_rows: int = 4000, whole_rows: bool = False) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text), learned from
    ``labelled`` (doc_id, text, lang).

    lang_pred is the likeliest language of the whole text and score its probability. A
    null text and one without a letter is ``und`` with score 0, and so is every text if
    nothing is labelled. Repeated rows stay; no rows give no rows; other columns are
    ignored, unless ``whole_rows`` adds the column ``row``, a struct of them all."""
    langs, weights, temperature = fit(labelled, sample_rows)
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # BINS rows, a column per language

    def guess(text: str | None) -> tuple[str, float]:
        if not langs or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0
        total, grams = np.zeros(len(langs)), 0
        for bins in gram_bins(text):
            total += shared.value[bins].sum(axis=0, dtype=np.float64)
            grams += len(bins)
        p = _softmax(total / grams / temperature)
        return langs[int(p.argmax())], float(p.max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.struct_field(batch["row"], "text") if whole_rows else batch["text"]
            made = [guess(t.as_py()) for t in texts]
            guesses = [pa.array([m[0] for m in made], pa.string()), pa.array([m[1] for m in made], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *guesses, *([batch["row"]] if whole_rows else [])], schema.names)

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row if whole_rows else "text")
    schema = T.StructType([rows.schema["doc_id"]]).add("lang_pred", "string").add("score", "double")
    if whole_rows:
        schema = schema.add(rows.schema["row"])
    return rows.mapInArrow(run, schema)
