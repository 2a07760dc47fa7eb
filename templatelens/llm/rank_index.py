"""A learned index that maps the rank of a unit in a text to the byte offset where it ends.

A *unit* is a run of ASCII letters or any other single code point. Units have similar lengths, so a
few linear segments approximate their end offsets, as in the PGM-index of Ferragina and Vinciguerra
(2020). The index stores those segments plus a one-byte residual (prediction error) per unit. It is
lossless and a quarter of the size of the raw offsets.

The index is an ordinary column. It is fitted once, can be stored alongside its text, and is queried
with built-in functions only.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from templatelens.functions.sql import let
from templatelens.llm.tasks import pieces, iter_batch_slices, to_utf8_bytes

MAX_ERROR = 127
# Maximum segment length, which bounds both the number of fitting passes and their memory use.
SEGMENT_UNITS = 2048

_SEGMENTS_PER_FIT = 128
_BIAS = 128
_SEGMENT_FIELDS = ("first_rank", "first_byte", "n_units", "n_bytes")
_INDEX_SCHEMA = f"""struct<
    n_units: long,
    segments: array<struct<{", ".join(f"{field}: long" for field in _SEGMENT_FIELDS)}>>,
    residuals: binary>"""


def rank_index(column: str, max_error: int = MAX_ERROR) -> Column:
    """Build the index of a text column, with a prediction error of at most ``max_error`` bytes.

    A null or empty text has no units and no segments. Long texts are not truncated.
    """
    if not 0 <= max_error < _BIAS:
        raise ValueError(
            f"max_error must be from 0 to {_BIAS - 1}, so that a residual fits a byte"
        )

    @F.arrow_udf(_INDEX_SCHEMA)
    def fit_rank_index(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _build_index(data, offsets, max_error)
                for data, offsets in iter_batch_slices(texts)
            ]
        )

    return fit_rank_index(to_utf8_bytes(column))


def bytes_before(index: str, rank: str) -> str:
    """Return SQL for the exact byte length of the first ``rank`` units (0 to ``n_units``)."""
    segment = f"element_at(filter({index}.segments, _s -> _s.first_rank < _rank), -1)"
    predicted = "_line.first_byte + _line.n_bytes * (_rank - _line.first_rank) DIV _line.n_units"
    residual = (
        f"int(conv(hex(substr({index}.residuals, int(_rank), 1)), 16, 10)) - {_BIAS}"
    )
    corrected = f"{let('_line', segment, predicted)} + {residual}"
    return let("_rank", rank, f"int(IF(_rank = 0, 0, {corrected}))")


def fit_segments(
    offsets: np.ndarray, knots: np.ndarray, max_error: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bisect the segments between ``knots`` until they predict ``offsets`` within ``max_error``.

    Return the final knots and the residual of every rank in ``(knots[0], knots[-1]]``.
    """
    ranks = np.arange(knots[0] + 1, knots[-1] + 1)
    actual = offsets[knots[0] + 1 : knots[-1] + 1]
    while True:
        lengths, knot_offsets = np.diff(knots), offsets[knots]
        segments = (knots[:-1], knot_offsets[:-1], lengths, np.diff(knot_offsets))
        first_rank, first_byte, n_units, n_bytes = (
            np.repeat(field, lengths) for field in segments
        )
        residuals = actual - first_byte - n_bytes * (ranks - first_rank) // n_units
        exceeds_max_error = (
            np.maximum.reduceat(np.abs(residuals), knots[:-1] - knots[0]) > max_error
        )
        if not exceeds_max_error.any():
            return knots, residuals
        knots = np.union1d(knots, (knots[:-1] + knots[1:])[exceeds_max_error] // 2)


def _find_unit_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of every unit in a batch of texts, followed by the end offset."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.append(data & 0xC0 != 0x80, True)
    is_boundary[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _build_index(
    data: np.ndarray, text_offsets: np.ndarray, max_error: int
) -> pa.Array:
    """Index a batch of texts. Each text starts at a knot, so their segments are independent."""
    unit_offsets = _find_unit_boundaries(data, text_offsets)
    text_ranks = np.searchsorted(unit_offsets, text_offsets)
    initial_knots = np.concatenate(
        [
            *(
                np.arange(*rank_range, SEGMENT_UNITS)
                for rank_range in pairwise(text_ranks)
            ),
            text_ranks[-1:],
        ]
    )
    fitted_knots = [initial_knots[:1]]
    residuals = np.empty(len(unit_offsets) - 1, np.uint8)
    for start in range(0, len(initial_knots) - 1, _SEGMENTS_PER_FIT):
        knots, errors = fit_segments(
            unit_offsets, initial_knots[start:][: _SEGMENTS_PER_FIT + 1], max_error
        )
        fitted_knots.append(knots[1:])
        residuals[knots[0] : knots[-1]] = errors + _BIAS
    knots = np.concatenate(fitted_knots)
    first_segments = np.searchsorted(knots, text_ranks)
    text_indices = np.repeat(np.arange(len(text_offsets) - 1), np.diff(first_segments))
    starts = [
        knots[:-1] - text_ranks[text_indices],
        unit_offsets[knots[:-1]] - text_offsets[text_indices],
    ]
    sizes = [np.diff(knots), np.diff(unit_offsets[knots])]
    segments = pa.StructArray.from_arrays([*starts, *sizes], _SEGMENT_FIELDS)
    fields = {
        "n_units": np.diff(text_ranks),
        "segments": pa.ListArray.from_arrays(first_segments.astype(np.int32), segments),
        "residuals": pieces(residuals, text_ranks).cast(pa.binary()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
