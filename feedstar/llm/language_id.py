"""Language identification with string kernels.

Two texts are as alike as the byte n-grams they share: each n-gram of two to
four bytes counts once, however often it occurs, and the count is normalised
by the sizes of both sets (a blended-spectrum presence kernel). Kernel ridge
regression, one classifier per language against all others, is fitted in the
space spanned by a few landmark texts (the Nyström method). As the kernel is a
product of presence vectors, the fitted landmarks fold into one weight column
per language, and texts are scored by one matrix product per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS
BATCH = 64
#: ASCII characters that are not letters only separate words.
TO_SPACE = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
#: Odd multipliers that spread an n-gram's bytes over the feature range, one for each place.
SPREAD = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)


def ngram_features(text: str) -> np.ndarray:
    """Feature numbers of the text's n-grams, with repeats; case and punctuation do not matter."""
    words = text.lower().encode("utf-8", "surrogatepass").translate(TO_SPACE).split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    total = data * np.uint32(SPREAD[0])
    grams = []
    for n, factor in enumerate(SPREAD[1:], start=2):
        if len(data) < n:
            break
        total = total[: len(data) - n + 1] + data[n - 1 :] * np.uint32(factor)
        grams.append((total ^ (total >> np.uint32(15))) * np.uint32(SPREAD[0]) >> np.uint32(32 - FEATURE_BITS))
    return np.concatenate(grams) if grams else np.zeros(0, np.uint32)


def presence_matrix(texts: list[str]) -> np.ndarray:
    """One row per text, 1 for each feature it has, scaled so that a text's kernel with itself is 1."""
    rows = np.zeros((len(texts), N_FEATURES), np.float32)
    for row, text in zip(rows, texts):
        row[ngram_features(text)] = 1
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """Languages in the order of the weight columns; no languages if nothing was labelled."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1; ``und`` and 0 for a null text or one without a letter."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if self.languages else []
        for at in range(0, len(known), BATCH):
            part = known[at : at + BATCH]
            values = presence_matrix([texts[i] for i in part]) @ self.weights + self.bias
            for i, best, value in zip(part, values.argmax(axis=1), values.max(axis=1)):
                names[i], scores[i] = self.languages[best], min(1.0, max(0.0, (float(value) + 1) / 2))
        return names, scores


def unpack_presence(bits: list[bytes]) -> np.ndarray:
    """Presence rows, scaled as those of ``presence_matrix``, from packed bits."""
    rows = np.unpackbits(np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), -1), axis=1)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def fit_ridge(bits: list[bytes], labels: list[str], landmarks: int, ridge: float) -> LanguageModel:
    """Nyström kernel ridge regression on packed presence rows; landmarks are spread evenly over the rows."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((N_FEATURES, 0), np.float32), np.zeros(0, np.float32))
    chosen = unpack_presence([bits[i] for i in np.unique(np.linspace(0, len(bits) - 1, min(landmarks, len(bits))).astype(int))])
    among = (chosen @ chosen.T).astype(np.float64)
    values, vectors = np.linalg.eigh(among)
    kept = values > 1e-6 * values.max()
    to_space = vectors[:, kept] / np.sqrt(values[kept])
    kernel = np.concatenate([unpack_presence(bits[at : at + BATCH]) @ chosen.T for at in range(0, len(bits), BATCH)])
    mapped = kernel.astype(np.float64) @ to_space
    targets = np.where(np.array(labels)[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    # Every language weighs the same, however many of the rows are its own.
    weight = 1 / (targets > 0).sum(axis=0)[np.argmax(targets, axis=1)]
    weight /= weight.sum()
    centre, offset = weight @ mapped, weight @ targets
    moved = mapped - centre
    gram = moved.T @ (moved * weight[:, None]) + ridge * np.eye(moved.shape[1])
    solved = np.linalg.solve(gram, moved.T @ ((targets - offset) * weight[:, None]))
    spread = to_space @ solved
    # In parts, because the landmarks in double precision would take twice their room again.
    weights = np.concatenate([(chosen[:, at : at + 4096].T @ spread).astype(np.float32) for at in range(0, N_FEATURES, 4096)])
    return LanguageModel(languages, weights, (offset - centre @ solved).astype(np.float32))


@F.pandas_udf(T.BinaryType())
def _packed_features(texts: pd.Series) -> pd.Series:
    def pack(text: str) -> bytes:
        present = np.zeros(N_FEATURES, bool)
        present[ngram_features(text)] = True
        return np.packbits(present).tobytes()

    return texts.map(pack)


def fit_languages(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    id_column: str = "doc_id",
    max_rows: int = 2000,
    landmarks: int = 400,
    ridge: float = 1e-4,
) -> LanguageModel:
    """Fit a model on a bounded sample of labelled texts: about ``max_rows``, shared evenly between the languages.

    The sample is chosen by a hash of the id, so it does not depend on how the
    table is stored. Workers turn the chosen texts, read whole, into presence
    bits; only those bits (8 KB a text) reach the driver. Rows without a text
    or a language are not used. At most ``max_rows`` languages are learned,
    the most frequent ones.
    """
    usable = labelled.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull())
    counts = usable.groupBy(F.col(language_column).alias("lang")).count().orderBy(F.desc("count"), "lang").limit(max_rows).collect()
    if not counts:
        return fit_ridge([], [], landmarks, ridge)
    share = max(1, max_rows // len(counts))
    draw = F.pmod(F.xxhash64(F.col(id_column)), F.lit(1_000_000))
    chosen = F.lit(False)
    for row in counts:
        bound = 1_000_000 if row["count"] <= share else max(1, 1_000_000 * share // row["count"])
        chosen = chosen | ((F.col(language_column) == row["lang"]) & (draw < bound))
    sample = usable.where(chosen).select(F.col(language_column).alias("lang"), F.xxhash64(id_column).alias("h"), _packed_features(text_column).alias("bits"))
    rows = sorted(sample.collect(), key=lambda r: (r["lang"], r["h"], r["bits"]))
    return fit_ridge([bytes(r["bits"]) for r in rows], [r["lang"] for r in rows], landmarks, ridge)


def predictor(model: LanguageModel) -> Callable[[str], Column]:
    """A column function that gives each text a struct of ``lang_pred`` and ``score``."""

    @F.pandas_udf(T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = model.predict(texts.tolist())
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return predict
