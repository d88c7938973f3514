"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded sample with
FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013): shards of the sample are
trained in parallel, and their states are averaged after each epoch. A held-out split of the sample is used to
calibrate the softmax temperature.

An n-gram has a weight only for the languages in whose examples it occurs, so the optimizer state and the model
scale with the sample size rather than with features times languages.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackrecord.llm.arrays import (
    count_values,
    group_sums,
    mix64,
    group_offsets,
    group_indices,
    concat_ranges,
)
from trackrecord.llm.batches import (
    Batches,
    to_list_array,
    split_batches,
    map_groups,
    map_partitions,
    map_texts,
)
from trackrecord.llm.documents import unique_column_name, select_texts, text_or_empty
from trackrecord.operators.joins import join_lookup
from trackrecord.session import create_literal_df
from trackrecord.sources.scratch import materialize, materialize_as_parquet

UNDETERMINED = "und"

# Every Nth example of each language, ordered by text hash, is held out for calibration.
_CALIBRATION_SHARE = 5

# Approximate number of weight-value products held in memory at once.
_TERMS_PER_STEP = 1 << 20

_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``max_examples`` bounds the expected sample size; each language gets an equal share of it, or all its distinct
    texts if it has fewer. ``alpha`` and ``beta`` set the learning rate, ``l1`` and ``l2`` the elastic net penalty.
    """

    max_examples: int = 20_000
    max_ngram: int = 3
    feature_bits: int = 18
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    shards: int = 8


@dataclass(frozen=True)
class Cells:
    """CSR index of (feature, language) cells, with ``offsets`` per feature and language ``labels`` per cell."""

    offsets: np.ndarray
    labels: np.ndarray
    languages: int

    def of(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell indices for ``features`` and the number of cells per feature."""
        starts = self.offsets.take(features)
        counts = self.offsets.take(features + 1) - starts
        return concat_ranges(starts, counts), counts

    def only(self, mask: np.ndarray) -> "Cells":
        """Return the cells selected by a boolean mask."""
        return Cells(
            group_offsets(mask)[self.offsets], self.labels[mask], self.languages
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` holds one non-zero weight per entry in ``cells``."""

    languages: list[str]
    max_ngram: int
    idf: np.ndarray
    cells: Cells
    weights: np.ndarray
    temperature: float


def train(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of ``docs``, with any number of languages.

    Texts are never truncated, and other columns are ignored. Rows with a null language or no letters are skipped,
    and duplicate texts count as one example. If there are no labelled rows, the model has no languages.
    """
    labelled_df = docs.select(
        text_or_empty(), F.col("lang").cast("string").alias("lang")
    )
    labelled_df = labelled_df.filter(F.col("lang").isNotNull() & _has_letter())
    labelled_df = labelled_df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 1)
    )
    languages, num_docs, sample_df = stratified_sample(labelled_df, training)
    idf = _compute_idf(labelled_df, num_docs, training)
    examples = materialize(_vectorize_sample(labelled_df, sample_df, idf, training))
    cells, weights = _fit_weights(
        examples.filter("shard >= 0"), len(languages), training
    )
    temperature = _fit_temperature(examples.filter("shard < 0"), cells, weights)
    return LanguageModel(
        languages, training.max_ngram, idf, cells, weights, temperature
    )


def stratified_sample(
    labelled_df: DataFrame, training: TrainingConfig
) -> tuple[list[str], int, DataFrame]:
    """Return the sorted languages, the input row count, and a sample stratified by language.

    The sample maps each selected (``lang``, ``draw``) to a ``label`` and ``shard``; shard -1 is the calibration set.
    ``draw`` is a hash of the text. Sampling rates are based on distinct hashes, so duplicates do not affect the sample.
    """
    hash_counts_df = materialize_as_parquet(labelled_df.groupBy("lang", "draw").count())
    stats = sorted(
        hash_counts_df.groupBy("lang").agg(F.count("*"), F.sum("count")).collect()
    )
    rates = [
        (lang, label, training.max_examples / len(stats) / num_texts)
        for label, (lang, num_texts, _) in enumerate(stats)
    ]
    rates = F.broadcast(
        create_literal_df(
            labelled_df.sparkSession, rates, "lang string, label int, rate double"
        )
    )
    sample_df = hash_counts_df.join(rates, "lang").filter(
        F.col("draw") / 2.0**63 < F.col("rate")
    )
    is_holdout = (
        F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        % _CALIBRATION_SHARE
        == 0
    )
    shard = (
        F.when(is_holdout, -1)
        .otherwise(F.pmod(F.hash("draw"), F.lit(training.shards)))
        .alias("shard")
    )
    return (
        [row[0] for row in stats],
        sum(row[2] for row in stats),
        sample_df.select("lang", "draw", "label", shard),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language (``lang_pred``) and its probability (``score``) for each row.

    Predictions use only the text, which is never truncated. Null texts, texts with no letters, and all texts when
    the model has no languages get ``und`` and 0. Ties are broken by language name. Null ids and duplicate rows
    are preserved, other columns are ignored, and empty input produces an empty result.
    """
    return (
        select_texts(docs)
        .select("doc_id", _prediction_column(docs, model).alias("found"))
        .select("doc_id", "found.*")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` (default: any) with a score of at least ``min_score``.

    Predictions match ``identify_language``, and rows are returned unchanged. A model with no languages cannot
    classify anything, so in that case only texts with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    prediction_col = unique_column_name(docs, "found")
    is_allowed = F.col(prediction_col)["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    scored_df = docs.withColumn(prediction_col, _prediction_column(docs, model))
    return scored_df.filter(
        is_allowed & (F.col(prediction_col)["score"] >= min_score)
    ).drop(prediction_col)


def count_ngrams(
    texts: pa.Array, max_ngram: int, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes, their counts, and the number per text. Non-letters become spaces."""
    lengths = pc.utf8_length(texts).to_numpy() + 2
    code_points = np.frombuffer(
        f" {'  '.join(texts.to_pylist())} ".encode("utf-32-le"), np.uint32
    )
    alphabet = np.flatnonzero(np.bincount(code_points))
    normalized = [
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in map(chr, alphabet)
    ]
    hash_lookup = np.zeros(alphabet[-1] + 1, np.uint32)
    hash_lookup[alphabet] = mix64(np.array([ord(char) for char in normalized]))
    char_hashes = hash_lookup[code_points]

    row_prefixes = (
        group_indices(lengths).astype(
            np.promote_types(np.min_scalar_type(len(texts) << bits), np.uint32)
        )
        << bits
    )
    hashes, keys = np.zeros_like(char_hashes), []
    for offset in range(min(max_ngram, len(char_hashes))):
        size = len(char_hashes) - offset
        hashes = (hashes[:size] + char_hashes[offset:]) * np.uint32(0x9E3779B1)
        keys.append(
            (row_prefixes[:size] | hashes >> 32 - bits)[
                row_prefixes[:size] == row_prefixes[offset:]
            ]
        )
    keys, counts = count_values(np.concatenate(keys))
    sizes = np.bincount((keys >> bits).astype(np.int64), minlength=len(texts))
    return (keys & (1 << bits) - 1).astype(np.int64), counts, sizes


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _tf_idf(
    texts: pa.Array, max_ngram: int, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized sparse TF-IDF vectors with sublinear term frequencies, as (features, values, sizes)."""
    features, counts, sizes = count_ngrams(texts, max_ngram, len(idf).bit_length() - 1)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return (
        features,
        values / np.repeat(np.sqrt(group_sums(values * values, sizes)), sizes),
        sizes,
    )


def _logits(
    cells: Cells,
    weights: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    logits = np.zeros(len(sizes) * cells.languages)
    row_offsets = group_indices(sizes) * cells.languages
    chunk_size = max(_TERMS_PER_STEP // cells.languages, 1)
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(features), chunk_size)
    ):
        cell_ids, counts = cells.of(features[chunk])
        terms = weights.take(cell_ids) * np.repeat(values[chunk], counts)
        logits += np.bincount(
            np.repeat(row_offsets[chunk], counts) + cells.labels.take(cell_ids),
            terms,
            len(logits),
        )
    return logits.reshape(len(sizes), cells.languages)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    """Build a struct column of ``lang_pred`` and ``score`` from the ``text`` column."""
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return undetermined
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.idf, astuple(model.cells), model.weights)
    )
    languages = pa.array(model.languages)
    max_ngram = model.max_ngram
    temperature = model.temperature

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        idf, cells, weights = broadcast_model.value
        vector_batches = (
            _tf_idf(batch["text"], max_ngram, idf)
            for batch in split_batches([pa.record_batch({"text": texts})])
        )
        logits = np.concatenate(
            [_logits(Cells(*cells), weights, *vectors) for vectors in vector_batches]
        )
        scores = np.exp(_log_softmax(logits / temperature).max(axis=1))
        return pa.StructArray.from_arrays(
            [languages.take(logits.argmax(axis=1)), scores], type=_PREDICTION_TYPE
        )

    return F.when(_has_letter(), predict(text_or_empty())).otherwise(undetermined)


def _compute_idf(
    labelled_df: DataFrame, num_docs: int, training: TrainingConfig
) -> np.ndarray:
    num_features = 1 << training.feature_bits

    def count_doc_frequencies(batches: Batches) -> Iterator[tuple]:
        doc_counts = np.zeros(num_features, np.int64)
        for batch in split_batches(batches):
            np.add.at(
                doc_counts,
                count_ngrams(batch["text"], training.max_ngram, training.feature_bits)[
                    0
                ],
                1,
            )
        yield np.flatnonzero(doc_counts), doc_counts[doc_counts > 0]

    counts_df = map_partitions(
        labelled_df.select("text"), count_doc_frequencies, "feature int, documents long"
    )
    totals = (
        counts_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_frequencies = np.zeros(num_features)
    doc_frequencies[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (np.log((1 + num_docs) / (1 + doc_frequencies)) + 1).astype(np.float32)


def _vectorize_sample(
    labelled_df: DataFrame,
    sample_df: DataFrame,
    idf: np.ndarray,
    training: TrainingConfig,
) -> DataFrame:
    """Deduplicate the sampled texts and convert them to sparse TF-IDF vectors."""
    texts_df = join_lookup(labelled_df, sample_df, ["lang", "draw"]).dropDuplicates(
        ["label", "draw"]
    )

    def vectorize(batch: pa.RecordBatch) -> tuple:
        features, values, lengths = _tf_idf(batch["text"], training.max_ngram, idf)
        return (
            batch["shard"],
            batch["draw"],
            batch["label"],
            to_list_array(features, lengths),
            to_list_array(values, lengths),
        )

    schema = "shard int, draw long, label int, features array<int>, values array<float>"
    return map_texts(texts_df, vectorize, schema)


def _unpack_sparse_vectors(
    examples: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features = examples["features"]
    values = examples["values"]
    return (
        features.flatten().to_numpy(),
        values.flatten().to_numpy(),
        features.value_lengths().to_numpy(),
    )


def _observed_cells(
    examples: DataFrame, languages: int, training: TrainingConfig
) -> Cells:
    """Index the distinct (feature, language) pairs that occur in ``examples``."""
    pairs_df = examples.select(F.explode("features").alias("feature"), "label")
    keys = (
        pairs_df.select(F.col("feature").cast("long") * languages + F.col("label"))
        .distinct()
        .toArrow()
    )
    features, labels = np.divmod(np.sort(keys.column(0).to_numpy()), max(languages, 1))
    counts = np.bincount(features, minlength=1 << training.feature_bits)
    return Cells(group_offsets(counts), labels.astype(np.int32), languages)


def _fit_weights(
    examples: DataFrame, languages: int, training: TrainingConfig
) -> tuple[Cells, np.ndarray]:
    """Fit sparse weights with FTRL. Per weight, ``z`` accumulates adjusted gradients and ``n`` squared gradients."""
    cells = _observed_cells(examples, languages, training)
    z, n = np.zeros((2, len(cells.labels)), np.float32)
    num_shards = examples.select("shard").distinct().count()
    for epoch in range(training.epochs):
        state = examples.sparkSession.sparkContext.broadcast((astuple(cells), z, n))
        train_shard = partial(_train_epoch, state=state, epoch=epoch, training=training)
        deltas_df = map_groups(
            examples, ["shard"], train_shard, "cell int, z double, n double"
        )
        totals = (
            deltas_df.groupBy("cell")
            .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
            .toArrow()
        )
        state.destroy()
        z[totals["cell"].to_numpy()] += totals["z"].to_numpy() / num_shards
        n[totals["cell"].to_numpy()] += totals["n"].to_numpy() / num_shards
    weights = _ftrl_weights(z, np.sqrt(n), training)
    return cells.only(weights != 0), weights[weights != 0]


def _ftrl_weights(
    z: np.ndarray, sqrt_n: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Compute the weights that minimize the cumulative regularized loss. They are exactly 0 where ``|z| <= l1``."""
    thresholded_z = z - np.clip(z, -training.l1, training.l1)
    return -thresholded_z / ((training.beta + sqrt_n) / training.alpha + training.l2)


def _train_epoch(
    examples: pa.Table, state: Broadcast, epoch: int, training: TrainingConfig
) -> tuple:
    """Train on a shard for one epoch and return the updated cells with their ``z`` and ``n`` deltas.

    Examples are shuffled deterministically, so the result does not depend on the input row order.
    """
    (examples,) = examples.combine_chunks().to_batches()
    (features, values, sizes), labels = (
        _unpack_sparse_vectors(examples),
        examples["label"].to_numpy(),
    )
    (cells, initial_z, initial_n), offsets = state.value, group_offsets(sizes)
    cells = Cells(*cells)
    z = initial_z.copy()
    n = initial_n.copy()
    for row in np.lexsort((labels, mix64(examples["draw"].to_numpy(), epoch))):
        span = slice(offsets[row], offsets[row + 1])
        cell_ids, counts = cells.of(features[span])
        cell_z = z[cell_ids]
        cell_n = n[cell_ids]
        x = np.repeat(values[span], counts)
        cell_labels = cells.labels[cell_ids]
        sqrt_n = np.sqrt(cell_n)
        weights = _ftrl_weights(cell_z, sqrt_n, training)
        error = np.exp(
            _log_softmax(np.bincount(cell_labels, weights * x, cells.languages))
        ).astype(np.float32)
        error[labels[row]] -= 1
        gradient = x * error[cell_labels]
        n[cell_ids] = cell_n = cell_n + gradient * gradient
        z[cell_ids] = (
            cell_z + gradient - (np.sqrt(cell_n) - sqrt_n) / training.alpha * weights
        )
    updated_ids = np.flatnonzero((z != initial_z) | (n != initial_n))
    return (
        updated_ids,
        z[updated_ids] - initial_z[updated_ids],
        n[updated_ids] - initial_n[updated_ids],
    )


def _fit_temperature(examples: DataFrame, cells: Cells, weights: np.ndarray) -> float:
    """Grid-search the temperature that minimizes log loss on ``examples``, or return 1 if there are none.

    Labels are smoothed as in Platt scaling; otherwise a perfectly classified set would drive the temperature to 0.
    """
    temperatures = np.geomspace(0.05, 20, 121)
    num_examples = examples.count()
    num_languages = cells.languages
    broadcast_model = examples.sparkSession.sparkContext.broadcast(
        (astuple(cells), weights)
    )

    def compute_losses(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            logits = _logits(
                Cells(*broadcast_model.value[0]),
                broadcast_model.value[1],
                *_unpack_sparse_vectors(batch),
            )
            targets = (
                num_examples * np.eye(num_languages)[batch["label"].to_numpy()] + 1
            ) / (num_examples + num_languages)
            yield temperatures, [
                -(targets * _log_softmax(logits / value)).sum()
                for value in temperatures
            ]

    losses_df = (
        map_partitions(examples, compute_losses, "temperature double, loss double")
        .groupBy("temperature")
        .sum("loss")
    )
    return min(
        ((loss, temperature) for temperature, loss in losses_df.collect()),
        default=(0, 1.0),
    )[1]
