"""Compression-based quality classifier: good text compresses better with a dictionary of good text than of bad text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from hitscope.llm.corpus import map_chunks, select_texts
from hitscope.llm.training import Calibration, calibrate, sample_labelled_documents

# Approximate compression block size. Compressed whole, a long text would mostly match itself instead of the dictionary.
BLOCK_BYTES = 1024
# Compressed size at which the margin gets half weight. Below this, a single chance match could dominate the margin.
_SHORT_TEXT_BYTES = 256
_COMPRESSION_LEVEL = 6
_CALIBRATION_STRIDE = 3


@dataclass(frozen=True)
class QualityModel:
    """Zstandard dictionaries for bad and good text, and the calibration that maps compressed sizes to a probability.

    ``known_lengths`` holds the minimum and maximum length, in bytes, of the texts used for calibration.
    """

    dictionaries: tuple[bytes, bytes]
    calibration: Calibration
    known_lengths: tuple[int, int]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 3000,
    max_bytes_per_class: int = 6 * 2**20,
    dictionary_bytes: int = 2**17,
) -> QualityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``: 1 good, 0 bad).

    The per-class limits cap the training sample. Two thirds of it build the dictionaries, and the other third is held
    out to calibrate the score. If the holdout lacks either label, every score is the fraction of good documents.
    """
    sample = sample_labelled_documents(
        docs, labels, max_rows_per_class, max_bytes_per_class
    )
    dictionaries = []
    holdout_texts = []
    holdout_labels = []
    for label in (0, 1):
        texts = list(
            dict.fromkeys(
                text.encode()
                for text, text_label in zip(sample.texts, sample.labels)
                if text_label == label
            )
        )
        holdout = texts[1::_CALIBRATION_STRIDE]
        del texts[1::_CALIBRATION_STRIDE]
        dictionaries.append(_build_dictionary(texts, dictionary_bytes))
        holdout_texts += holdout
        holdout_labels += [label] * len(holdout)
    length_range = min(map(len, holdout_texts), default=0), max(
        map(len, holdout_texts), default=0
    )
    features = _build_calibration_features(
        *_compute_compression_stats(dictionaries, holdout_texts), length_range
    )
    calibration = calibrate(
        features, np.array(holdout_labels), sample.positive_share(0.5)
    )
    return QualityModel(tuple(dictionaries), calibration, length_range)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``margin``, ``ratio`` and ``score`` for each row of ``docs``, without a shuffle.

    Let b and g be the compressed sizes of the whole text with the bad and good dictionaries. The margin is
    (b - g) / (b + g), and the ratio is g divided by the uncompressed size. The score is the probability that the text
    is good. It is based on the margin, whose weight grows with the compressed size. A low ratio indicates repetitive
    text, which neither dictionary helps to compress.

    Null and empty texts have margin and ratio 0. Rows are scored independently, so null and duplicate ids pass through.
    """

    def score_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        margins, ratios, lengths = _compute_compression_stats(
            model.dictionaries, chunk["text"].cast(pa.large_binary()).to_pylist()
        )
        scores = model.calibration(
            _build_calibration_features(margins, ratios, lengths, model.known_lengths)
        )
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "margin": margins,
                "ratio": ratios,
                "score": scores,
            }
        )

    return map_chunks(
        select_texts(docs),
        score_chunk,
        "doc_id long, margin double, ratio double, score double",
    )


def _build_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there is too little to train on."""
    blocks = [block for text in texts for block in _split_into_blocks(text)]
    try:
        return zstandard.train_dictionary(
            size, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-size:]


def _compute_compression_stats(
    dictionaries: tuple[bytes, bytes], texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the margin, compression ratio and byte length of each text."""
    sizes = []
    for dictionary in map(zstandard.ZstdCompressionDict, dictionaries):
        compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            dictionary,
            write_content_size=False,
            write_dict_id=False,
        ).compress
        sizes.append(
            np.array(
                [
                    sum(len(compress(block)) for block in _split_into_blocks(text))
                    for text in texts
                ],
                float,
            )
        )
    bad_sizes, good_sizes = sizes
    lengths = np.maximum([len(text) for text in texts], 1)
    return (
        (bad_sizes - good_sizes) / np.maximum(bad_sizes + good_sizes, 1),
        np.minimum(good_sizes / lengths, 1),
        lengths,
    )


def _build_calibration_features(
    margins: np.ndarray,
    ratios: np.ndarray,
    lengths: np.ndarray,
    length_range: tuple[int, int],
) -> np.ndarray:
    """Build the calibration features. Shortness is included because short texts compress poorly regardless of content.

    Its lengths are clipped to ``length_range`` so that length alone cannot decide an unusually long or short text's score.
    """
    compressed_sizes = ratios * lengths
    margin_weights = compressed_sizes / (compressed_sizes + _SHORT_TEXT_BYTES)
    shortness = _SHORT_TEXT_BYTES / (lengths.clip(*length_range) + _SHORT_TEXT_BYTES)
    return np.column_stack([margins * margin_weights, ratios, ratios**2, shortness])


def _split_into_blocks(text: bytes) -> list[bytes]:
    num_blocks = -(-len(text) // BLOCK_BYTES)
    return [
        text[len(text) * i // num_blocks : len(text) * (i + 1) // num_blocks]
        for i in range(num_blocks)
    ]
