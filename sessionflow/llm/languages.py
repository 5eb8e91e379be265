"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

The model is trained by stochastic gradient descent on a sample of labelled documents. A separate part
of the sample calibrates its probabilities, and a text whose best one is below `MIN_SCORE` is rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.llm.common import documents

UNKNOWN = "und"
BUCKETS = 1 << 14
DIMENSIONS = 16
EPOCHS = 12
RATE = 4.0
#: About so many labelled documents of each language are drawn for training, by hash.
SAMPLE_PER_LANGUAGE = 500
#: One in so many of them calibrates the probabilities instead.
CALIBRATE_EVERY = 5
MIN_SCORE = 0.4

FEATURES = T.StructType([
    T.StructField("buckets", T.ArrayType(T.IntegerType())),
    T.StructField("shares", T.ArrayType(T.FloatType())),
])
PREDICTION = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("rejected", T.BooleanType()),
])

#: ASCII characters other than letters separate words; all bytes of other characters are kept.
_LETTER_BYTES = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_WORD_CHARACTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    return any(match[0].isalpha() for match in _WORD_CHARACTER.finditer(text))


def subword_counts(text: str) -> np.ndarray:
    """How many subwords of three and four bytes, word borders included, fall into each bucket."""
    data = np.frombuffer(f" {text.lower()} ".encode().translate(_LETTER_BYTES), np.uint8).astype(np.uint32)
    three = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    four = three[:-1] | data[3:] << np.uint32(24)
    hashes = np.concatenate([three * np.uint32(2654435761), four * np.uint32(2246822519) + np.uint32(374761393)])
    return np.bincount(hashes >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)


@F.arrow_udf(FEATURES)
def features(texts: pa.Array) -> pa.Array:
    """The buckets that a text has subwords in, with their shares."""
    buckets, shares = [], []
    for text in texts:
        counts = subword_counts(text.as_py())
        buckets.append(np.flatnonzero(counts).astype(np.int32))
        shares.append((counts[buckets[-1]] / max(1, counts.sum())).astype(np.float32))
    return pa.StructArray.from_arrays(
        [pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["buckets", "shares"]
    )


@dataclass
class LanguageModel:
    """`weights`: what a subword of each bucket adds to each language, embeddings and output layer in one."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether that is too low to trust."""
        if not self.languages or not text or not has_letter(text):
            return UNKNOWN, 0.0, True
        counts = subword_counts(text)
        scores = softmax(counts @ self.weights / max(1, counts.sum()) + self.bias)
        best = int(scores.argmax())
        return self.languages[best], float(scores[best]), bool(scores[best] < MIN_SCORE)


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]], seed: int = 0) -> LanguageModel:
    """Train on (language, buckets, shares) rows. Without rows, every text is `und`."""
    languages = sorted({row[0] for row in rows})
    random = np.random.default_rng(seed)
    embeddings = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    order = random.permutation(len(rows))
    calibrating, training = order[::CALIBRATE_EVERY], np.delete(order, np.s_[::CALIBRATE_EVERY])
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(training):
            language, buckets, shares = rows[i]
            average = shares @ embeddings[buckets]
            error = softmax(average @ output + bias)
            error[languages.index(language)] -= 1
            back = output @ error
            output -= rate * np.outer(average, error)
            bias -= 0.01 * rate * error
            embeddings[buckets] -= rate * np.outer(shares, back)
    weights = embeddings @ output
    sharpness = _calibrated([rows[i] for i in calibrating], languages, weights, bias)
    return LanguageModel(languages, weights * sharpness, bias * sharpness)


def _calibrated(rows: list, languages: list[str], weights: np.ndarray, bias: np.ndarray) -> float:
    """The factor on all scores that makes the rows' probabilities fit their labels best."""
    if not rows:
        return 1.0
    scores = np.array([shares @ weights[buckets] + bias for _, buckets, shares in rows])
    right = [languages.index(language) for language, _, _ in rows]
    loss = lambda factor: -np.log(softmax(scores * factor)[range(len(rows)), right] + 1e-12).mean()
    return min(np.geomspace(0.25, 4, 17), key=loss)


def train(labelled: DataFrame, *, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Train on about `SAMPLE_PER_LANGUAGE` documents of each language; rows without text or language don't count."""
    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(key).alias("key")
    )
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return fit([])
    rate = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_PER_LANGUAGE / n))))
    draw = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) / 1_000_000
    sample = rows.filter(draw < F.element_at(rate, F.col("lang"))).select("key", "lang", features("text").alias("x"))
    found = sample.select("key", "lang", "x.*").toArrow().sort_by([("lang", "ascending"), ("key", "ascending")])
    # Arrays that stay in Arrow's memory: as Python objects they would take ten times as much.
    return fit([
        (lang.as_py(), buckets.values.to_numpy(), shares.values.to_numpy())
        for lang, buckets, shares in zip(found["lang"], found["buckets"], found["shares"], strict=True)
    ])


def identify(model: LanguageModel):
    """UDF from a text to its `lang`, `score` and `rejected`. Null and letterless texts are `und`, rejected."""

    def predict(texts: pa.Array) -> pa.Array:
        found = [dict(zip(("lang", "score", "rejected"), model.predict(text.as_py()), strict=True)) for text in texts]
        return pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]))

    predict.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(predict, PREDICTION)


def held_out(key: str = "doc_id"):
    """Whether a document is kept from training, to measure accuracy on."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language the model, trained on those among them with a label, is sure of."""
    model = train(docs.filter(~held_out()))
    return docs.filter(~identify(model)("text")["rejected"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was kept from training."""
    docs = documents(spark, data_dir)
    model = train(docs.filter(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), identify(model)("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"
    )
