"""Language identification using sparse logistic regression on character n-gram TF-IDF features.

Document frequencies are computed over all labelled texts. The classifier is fitted on a bounded sample:
in each epoch every shard runs FTRL over its examples, and Spark averages the shard states. One
shard is held out for probability calibration. Only the sampled texts are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tillroll.llm.columns import or_empty
from tillroll.llm.softmax import Ftrl, fit_temperature, log_softmax
from tillroll.operators.joins import lookup_join
from tillroll.sources.folders import pinned

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
# 2**32 divided by the golden ratio, the usual factor for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)
_CALIBRATION_SHARD = -1


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Up to ``max_examples`` full texts are sampled, balanced across languages where possible.

    Within each language, every ``calibrate_every``-th example is held out for temperature scaling.
    """

    max_examples: int = 6_000
    calibrate_every: int = 5
    shards: int = 4
    epochs: int = 2
    optimizer: Ftrl = Ftrl()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier with the ``idf`` of all features and per-language ``weights`` for active ``features``."""

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and its calibrated probability ``score``, based only on the full text.

        Returns ``und`` with a score of 0 if the text is null or contains no letters, or if
        the model has no languages.
        """

        @arrow_udf("lang_pred string, score double")
        def predict_language(contents: pa.Array) -> pa.Array:
            predictions = [self._guess(_decode_text(content)) for content in contents]
            return pa.array(
                predictions,
                pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
            )

        return predict_language(or_empty(text).cast("binary"))

    def logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the uncalibrated per-language logits for one TF-IDF vector."""
        weight_indices = np.searchsorted(self.features, features)
        matched = np.flatnonzero(weight_indices < len(self.features))
        matched = matched[self.features[weight_indices[matched]] == features[matched]]
        return values[matched] @ self.weights[weight_indices[matched]]

    def _guess(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        log_probs = log_softmax(
            self.logits(*_tf_idf(text, self.idf)) / self.temperature
        )
        return self.languages[log_probs.argmax()], float(np.exp(log_probs.max()))


def fit_language_model(
    labelled_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on the rows with a non-null language and a text containing at least one letter.

    Training examples are deduplicated, and the model does not depend on row order.
    Other columns are ignored. If there are no valid rows, the model has no languages.
    """
    pairs_df = labelled_df.select(
        text_column, col(language_column).cast("string")
    ).toDF("text", "language")
    valid_df = pairs_df.where(col("language").isNotNull() & col("text").rlike(r"\p{L}"))
    keyed_df = valid_df.select(
        xxhash64("text", "language").alias("key"),
        "language",
        col("text").cast("binary"),
    )
    languages, sampled_keys = _sample_examples(keyed_df, config)
    model = LanguageModel(
        languages,
        _compute_idf(keyed_df),
        np.empty(0, np.int32),
        np.empty((0, len(languages))),
    )
    if not languages:
        return model

    @arrow_udf("features array<int>, values array<float>")
    def vectorize(contents: pa.Array) -> pa.Array:
        vectors = [_tf_idf(_decode_text(content), idf) for content in contents]
        return pa.array(
            vectors,
            pa.struct(
                {"features": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
            ),
        )

    idf = model.idf
    sample_df = keyed_df.join(
        broadcast(labelled_df.sparkSession.createDataFrame(sampled_keys)), "key"
    ).distinct()
    vectors_df = sample_df.select(
        "key", "shard", "label", vectorize("text").alias("vector")
    )
    with pinned(
        labelled_df.sparkSession, vectors_df.select("key", "shard", "label", "vector.*")
    ) as examples_df:
        state = np.zeros((2, _NUM_FEATURES, len(languages)))
        for epoch in range(config.epochs):
            _run_epoch(
                examples_df.where(col("shard") != _CALIBRATION_SHARD),
                state,
                config.optimizer,
                epoch,
            )
        weights = config.optimizer.weights(state)
        features = np.flatnonzero(weights.any(axis=1)).astype(np.int32)
        model = replace(model, features=features, weights=weights[features])
        return _calibrate(model, examples_df.where(col("shard") == _CALIBRATION_SHARD))


def identify_languages(
    documents_df: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id with the ``lang_pred`` and ``score`` from :meth:`LanguageModel.predict`.

    Ties between languages are broken alphabetically. Rows are scored independently, regardless of
    their ids. Other columns are ignored, and empty input produces empty output.
    """
    predictions_df = documents_df.select(id_column, model.predict(text_column)).toDF(
        "key", "guess"
    )
    return predictions_df.select(col("key").alias(id_column), "guess.*")


def drop_unidentified(
    documents_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose language is identified with probability at least ``min_score``, preserving all columns.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents_df.where(col(text_column).rlike(r"\p{L}"))
    return documents_df.where(
        model.predict(text_column)["score"] >= max(min_score, np.finfo(float).tiny)
    )


def _sample_examples(
    df: DataFrame, config: TrainingConfig
) -> tuple[tuple[str, ...], pa.Table]:
    """Return the languages and the ``key``, ``label`` and ``shard`` of up to ``max_examples`` distinct examples."""
    with pinned(df.sparkSession, df.select("key", "language").distinct()) as keys_df:
        with_counts_df = lookup_join(
            keys_df, keys_df.groupBy("language").count(), "language"
        )
        # The i-th smallest of n hashes lies near i / n of the range, so scaling by n approximates a per-language rank.
        rank = shiftrightunsigned("key", 1).cast("double") * col("count")
        sample_pdf = (
            with_counts_df.orderBy(rank, "key")
            .limit(config.max_examples)
            .select("key", "language")
            .toArrow()
            .to_pandas()
        )
    languages, labels = np.unique(sample_pdf["language"], return_inverse=True)
    row_numbers = sample_pdf.groupby("language").cumcount().to_numpy() + 1
    shards = np.where(
        row_numbers % config.calibrate_every,
        row_numbers % config.shards,
        _CALIBRATION_SHARD,
    )
    return tuple(languages), pa.table(
        {"key": sample_pdf["key"], "label": labels, "shard": shards}
    )


def _compute_idf(df: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            counts[-1] += batch.num_rows
            for content in batch["text"]:
                counts[_hash_ngrams(_decode_text(content))] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    totals = (
        df.select("text")
        .mapInArrow(count_doc_freqs, "feature long, n long")
        .groupBy("feature")
        .sum("n")
        .toArrow()
    )
    # The last element holds the total document count.
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _run_epoch(
    examples_df: DataFrame, state: np.ndarray, optimizer: Ftrl, epoch: int
) -> None:
    """Train each shard from ``state`` and update it in place, averaging each feature over the shards that saw it."""
    shape = state.shape
    active_features = np.flatnonzero(state[1].any(axis=1))
    initial_state = state[:, active_features]

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = np.zeros(shape)
        local_state[:, active_features] = initial_state
        for features, values, label in _iter_examples(shard.sort_by("order")):
            optimizer.learn(local_state, features, values, label)
        seen_features = np.unique(
            shard["features"].combine_chunks().flatten().to_numpy()
        )
        flat_indices = np.ravel_multi_index(
            np.ix_(range(2), seen_features, range(shape[2])), shape
        ).ravel()
        return pa.table({"cell": flat_indices, "value": local_state.take(flat_indices)})

    shuffled_df = examples_df.withColumn("order", xxhash64("key", lit(epoch)))
    states_df = shuffled_df.groupBy("shard").applyInArrow(
        train_shard, "cell long, value double"
    )
    # Average as decimals so the result does not depend on summation order.
    mean_state = (
        states_df.groupBy("cell")
        .agg(avg(col("value").cast("decimal(24,12)")).cast("double"))
        .toArrow()
    )
    state.put(mean_state[0].to_numpy(), mean_state[1].to_numpy())


def _calibrate(model: LanguageModel, examples_df: DataFrame) -> LanguageModel:
    scored = examples_df.mapInArrow(
        partial(_score_examples, model), "label long, logits array<double>"
    ).toArrow()
    logits = np.array(scored["logits"].to_pylist())
    return replace(
        model, temperature=fit_temperature(logits, scored["label"].to_numpy())
    )


def _score_examples(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        logits = [
            model.logits(features, values)
            for features, values, _ in _iter_examples(batch)
        ]
        yield pa.record_batch(
            {
                "label": batch["label"],
                "logits": pa.array(logits, pa.list_(pa.float64())),
            }
        )


def _iter_examples(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    for features, values, label in zip(
        rows["features"], rows["values"], rows["label"], strict=True
    ):
        yield features.values.to_numpy(), values.values.to_numpy(), label.as_py()


def _decode_text(content: pa.BinaryScalar) -> str:
    return content.as_py().decode(errors="replace")


def _hash_ngrams(text: str) -> np.ndarray:
    """Hash each character n-gram (n = 1 to 3) of the lowercased, space-padded text to a feature index."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    hashes = [code_points * _HASH_FACTOR]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ code_points[offset:]) * _HASH_FACTOR)
    return (np.concatenate(hashes) >> (32 - _FEATURE_BITS)).view(np.int32)


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse, L2-normalized TF-IDF vector with log-scaled term frequencies."""
    features, counts = np.unique(_hash_ngrams(text), return_counts=True)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / np.linalg.norm(values)
