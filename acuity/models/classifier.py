"""The student model: TF-IDF features followed by dense layers. One layer is a linear model, and more form an MLP."""

from __future__ import annotations

import io
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple, Protocol
from zipfile import BadZipFile

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    lit,
    map_from_arrays,
    unwrap_udt,
    when,
)

from acuity.errors import DataError
from acuity.functions.terms import Analyzer, SparseRows, Vocabulary
from acuity.functions.vectors import vectors_to_sparse_rows
from acuity.levels import LEVELS, PROBABILITY_COLUMNS
from acuity.sources.files import read_bytes, require_path, write_bytes

ARTIFACT_FORMAT = 1
DEFAULT_VERSION = "v2"

PREDICTION_COLUMNS = ("predicted_level", *PROBABILITY_COLUMNS)
PREDICTION_SCHEMA = ", ".join(
    ["predicted_level string", *(f"{name} double" for name in PROBABILITY_COLUMNS)]
)


class Classifier(Protocol):
    """The model interface used by evaluation and serving."""

    version: str

    def predict(self, df: DataFrame, text_col: str = "medical_abstract") -> DataFrame:
        """Add `predicted_level` and a probability column per level. Ties go to the level that sorts first.

        A text with no in-vocabulary terms is scored from the intercepts. A null text produces nulls.
        """


class Layer(NamedTuple):
    """A dense layer. `weights` has shape (inputs, outputs). The last layer's outputs are in `LEVELS` order."""

    weights: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True, eq=False)
class TextClassifier:
    """A model small enough to ship to every task, so it scores batch or streaming DataFrames without a shuffle."""

    vocabulary: Vocabulary
    layers: tuple[Layer, ...]
    version: str = DEFAULT_VERSION

    def predict(self, df: DataFrame, text_col: str = "medical_abstract") -> DataFrame:
        vocabulary, layers = self.vocabulary, self.layers

        @arrow_udf(PREDICTION_SCHEMA)
        def classify(texts: pa.Array) -> pa.Array:
            encoded = texts.dictionary_encode()
            return _predict_batch(vocabulary.weigh(encoded.dictionary), layers).take(
                encoded.indices
            )

        return df.withColumn("prediction", classify(text_col)).selectExpr(
            "* EXCEPT (prediction)", "prediction.*"
        )

    def save(self, spark: SparkSession, path: str) -> int:
        """Write the analyzer, vocabulary and layers to a single NumPy archive, and return its size in bytes."""
        metadata = {
            "format": ARTIFACT_FORMAT,
            "version": self.version,
            "levels": LEVELS,
            "analyzer": asdict(self.vocabulary.analyzer),
            "sublinear_tf": self.vocabulary.sublinear_tf,
            "terms": self.vocabulary.terms.to_pylist(),
            "n_layers": len(self.layers),
        }
        arrays = {
            "description": json.dumps(metadata).encode(),
            "idf": self.vocabulary.idf,
        }
        for i, layer in enumerate(self.layers):
            arrays[f"weights_{i}"], arrays[f"bias_{i}"] = layer
        archive = io.BytesIO()
        np.savez(archive, **arrays)
        write_bytes(spark, path, archive.getvalue())
        return archive.getbuffer().nbytes

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        """Load a model written by `save`. The archive contains only data, so loading never executes code."""
        require_path(spark, path, "model")
        try:
            return cls._unpack(
                np.load(io.BytesIO(read_bytes(spark, path)), allow_pickle=False)
            )
        except (BadZipFile, EOFError, KeyError, ValueError, Py4JJavaError) as exc:
            raise DataError(
                f"{path} is not a model that this version can read"
            ) from exc

    @classmethod
    def _unpack(cls, archive: Mapping[str, np.ndarray]) -> TextClassifier:
        metadata = json.loads(archive["description"].item())
        if metadata["format"] != ARTIFACT_FORMAT or tuple(metadata["levels"]) != LEVELS:
            raise ValueError("it has another format or other levels")
        analyzer_config = metadata["analyzer"]
        analyzer = Analyzer(
            tuple(analyzer_config["stop_words"]),
            tuple(analyzer_config["ngram_range"]),
            analyzer_config["pattern"],
        )
        terms = pa.array(metadata["terms"], pa.string())
        return cls(
            Vocabulary(analyzer, terms, archive["idf"], metadata["sublinear_tf"]),
            tuple(
                Layer(archive[f"weights_{i}"], archive[f"bias_{i}"])
                for i in range(metadata["n_layers"])
            ),
            metadata["version"],
        )


def classify_vectors(features: Column | str, layers: Sequence[Layer]) -> Column:
    """Score MLlib vectors and return a struct of `PREDICTION_COLUMNS`. A null vector produces null."""

    @arrow_udf(PREDICTION_SCHEMA)
    def classify(vectors: pa.Array) -> pa.Array:
        return _predict_batch(
            vectors_to_sparse_rows(vectors), layers, vectors.is_null()
        )

    return classify(unwrap_udt(features))


def probability_map(prediction: Column | DataFrame) -> Column:
    """Build a level-to-probability map from a scored DataFrame or struct. The map is null if the prediction is."""
    by_level = map_from_arrays(
        lit(list(LEVELS)), array(*(prediction[name] for name in PROBABILITY_COLUMNS))
    )
    return when(prediction["predicted_level"].isNotNull(), by_level)


def _predict_batch(
    features: SparseRows, layers: Sequence[Layer], is_null: pa.Array | None = None
) -> pa.Array:
    probabilities = softmax(logits(features, layers))
    name_order = np.argsort(LEVELS)
    levels = pa.array(LEVELS).take(
        name_order[probabilities[:, name_order].argmax(axis=1)]
    )
    return pa.StructArray.from_arrays(
        [levels, *probabilities.T], PREDICTION_COLUMNS, mask=is_null
    )


def logits(features: SparseRows, layers: Sequence[Layer]) -> np.ndarray:
    """Run the forward pass, with ReLU activations between layers, and return the last layer's outputs.

    The summation order is fixed, so a text's result does not depend on the other texts in its batch.
    """
    first_layer, *remaining_layers = layers
    n_rows, row_indices, col_indices, values = features
    sums = [
        np.bincount(row_indices, values * unit_weights[col_indices], n_rows)
        for unit_weights in first_layer.weights.T
    ]
    outputs = np.column_stack(sums) + first_layer.bias
    for layer in remaining_layers:
        outputs = (
            np.einsum("ri,io->ro", np.maximum(outputs, 0), layer.weights) + layer.bias
        )
    return outputs


def softmax(scores: np.ndarray) -> np.ndarray:
    exponentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exponentials / exponentials.sum(axis=1, keepdims=True)
