"""Teachers backed by pretrained language models, with their own subword tokenizers.

The libraries are imported inside tasks, so only the executors that run labelling need them. A task uses the GPU that
Spark assigns to it (`spark.task.resource.gpu.amount`), falling back to the first available GPU and then to its CPUs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from acuity.errors import DataError
from acuity.functions.sql import is_in
from acuity.models.classifier import softmax
from acuity.models.teacher import Scorer, Teacher, TokenCounter

NETWORK_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
BINARY_LABELS = ("LABEL_0", "LABEL_1")
MAX_SHIPPED_BYTES = 512 * 1024**2

# Maps each input of an exported encoder to the tokenizer encoding attribute that supplies it.
ENCODER_INPUTS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


def onnx_teacher(
    model_dir: str, name: str | None = None, labels: Sequence[str] = BINARY_LABELS
) -> Teacher:
    """Build a teacher from a sequence classifier exported as `model.onnx` and `tokenizer.json`.

    The model must output logits for `labels`. `model_dir` must be a local path on every executor: a shared mount, or
    an archive distributed with `--archives`.
    """
    tokenizer_path = Path(model_dir, TOKENIZER_FILE)
    return _build_onnx_teacher(
        name or model_dir,
        tokenizer_path.read_bytes,
        lambda: f"{model_dir}/{NETWORK_FILE}",
        labels,
    )


def load_broadcast_teacher(
    files_df: DataFrame, name: str, labels: Sequence[str] = BINARY_LABELS
) -> Teacher:
    """Build an ONNX teacher from a table of `file_name` and `content`, broadcasting the model and tokenizer files."""
    required_df = files_df.where(
        is_in("file_name", (NETWORK_FILE, TOKENIZER_FILE))
    ).where("content IS NOT NULL")
    n_files, n_names, n_bytes = required_df.selectExpr(
        "count(*)", "count(DISTINCT file_name)", "sum(length(content))"
    ).first()
    if (n_files, n_names) != (2, 2):
        raise DataError(
            f"a teacher needs exactly one {NETWORK_FILE} and one {TOKENIZER_FILE}"
        )
    if n_bytes > MAX_SHIPPED_BYTES:
        raise DataError(
            f"a teacher of {n_bytes} bytes is too large to send; put it in a folder that executors see"
        )
    contents = {
        file_name: bytes(content)
        for file_name, content in required_df.select("file_name", "content").collect()
    }
    files_bc = files_df.sparkSession.sparkContext.broadcast(contents)
    return _build_onnx_teacher(
        name,
        lambda: files_bc.value[TOKENIZER_FILE],
        lambda: files_bc.value[NETWORK_FILE],
        labels,
    )


def _build_onnx_teacher(
    name: str,
    get_tokenizer_json: Callable[[], bytes],
    get_model: Callable[[], bytes | str],
    labels: Sequence[str],
) -> Teacher:
    def read_tokenizer() -> Any:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(get_tokenizer_json())
        tokenizer.no_truncation()
        return tokenizer

    def load_tokenizer() -> TokenCounter:
        tokenizer = read_tokenizer()
        tokenizer.no_padding()
        return lambda texts: [
            len(encoding) for encoding in tokenizer.encode_batch(texts)
        ]

    def load_model(max_length: int) -> Scorer:
        import onnxruntime

        tokenizer = read_tokenizer()
        tokenizer.enable_truncation(max_length)
        tokenizer.enable_padding(**{**(tokenizer.padding or {}), "length": None})
        providers = ["CPUExecutionProvider"]
        if "CUDAExecutionProvider" in onnxruntime.get_available_providers():
            providers.insert(
                0, ("CUDAExecutionProvider", {"device_id": _get_assigned_gpu()})
            )
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = TaskContext.get().cpus()
        session = onnxruntime.InferenceSession(get_model(), options, providers)

        def score(texts: list[str]) -> list[list[dict[str, Any]]]:
            encodings = tokenizer.encode_batch(texts)
            input_feed = {
                spec.name: np.array(
                    [
                        getattr(encoding, ENCODER_INPUTS[spec.name])
                        for encoding in encodings
                    ],
                    np.int64,
                )
                for spec in session.get_inputs()
            }
            return _logits_to_label_scores(session.run(None, input_feed)[0], labels)

        return score

    return Teacher(name, load_model, load_tokenizer)


def transformers_teacher(checkpoint: str) -> Teacher:
    """Build a teacher from a Transformers sequence classifier, given its Hub name or a path on every executor."""

    def read_tokenizer() -> Any:
        from transformers import AutoTokenizer

        return AutoTokenizer.from_pretrained(checkpoint)

    def load_tokenizer() -> TokenCounter:
        tokenizer = read_tokenizer()
        return lambda texts: tokenizer(texts, return_length=True, verbose=False)[
            "length"
        ]

    def load_model(max_length: int) -> Scorer:
        import torch
        from transformers import AutoModelForSequenceClassification

        device = f"cuda:{_get_assigned_gpu()}" if torch.cuda.is_available() else "cpu"
        tokenizer = read_tokenizer()
        model = (
            AutoModelForSequenceClassification.from_pretrained(checkpoint)
            .to(device)
            .eval()
        )
        labels = [
            model.config.id2label[label_id]
            for label_id in range(model.config.num_labels)
        ]

        def score(texts: list[str]) -> list[list[dict[str, Any]]]:
            encoded = tokenizer(
                texts,
                padding=True,
                truncation=True,
                max_length=max_length,
                return_tensors="pt",
            )
            with torch.inference_mode():
                return _logits_to_label_scores(
                    model(**encoded.to(device)).logits.float().cpu().numpy(), labels
                )

        return score

    return Teacher(checkpoint, load_model, load_tokenizer)


def _get_assigned_gpu() -> int:
    gpu_resource = TaskContext.get().resources().get("gpu")
    return int(gpu_resource.addresses[0]) if gpu_resource else 0


def _logits_to_label_scores(
    logits: np.ndarray, labels: Sequence[str]
) -> list[list[dict[str, Any]]]:
    return [
        [
            {"label": label, "score": score}
            for label, score in zip(labels, scores, strict=True)
        ]
        for scores in softmax(logits.astype(np.float64)).tolist()
    ]
