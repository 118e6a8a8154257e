"""Filter out repetitive and incompressible text by its Zstandard compression ratio.

The compression ratio of prose falls in a band that depends strongly on length and only weakly on topic.
Text far below the band is repetitive; text above it is noise or encoded data. Fixed-size chunks are
checked as well as the full text, since a repetitive half and a random half would average out.

Bands are fitted to the corpus per length bin, using the median ratio and the median absolute deviation (MAD),
which are robust to a minority of outliers. Writing systems compress differently, so separate bands are fitted
for each character width (bytes per character).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    col,
    floor,
    lit,
    log2,
    octet_length,
    posexplode,
    size,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from cardsift.llm import arrays

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 3

# The ratio histogram has this many length bins per doubling of text length, plus a separate bin for chunks.
_CLASSES_PER_DOUBLING = 2
_CHUNK_CLASS = -1
_RATIO_STEP = 0.001
# Converts the MAD to the standard deviation of a normal distribution.
_MAD_SCALE = 1.4826

_RATIOS_TYPE = pa.struct(
    {
        "base_failed": pa.bool_(),
        "width": pa.int64(),
        "ratio": pa.float64(),
        "chunks": pa.list_(pa.float64()),
    }
)
_METRICS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "reason": pa.string(),
        "ratio": pa.float64(),
        "repetitive_share": pa.float64(),
        "incompressible_share": pa.float64(),
    }
)


class CompressionBands(NamedTuple):
    """Accepted compression ratio ranges for full texts and chunks.

    ``texts`` holds (size in bytes, min ratio, max ratio) points; limits between them are interpolated on log size.
    ``chunks`` is the (min ratio, max ratio) for a chunk. If unset, chunks use the limits for a text of the same size.
    """

    texts: tuple[tuple[float, float, float], ...]
    chunks: tuple[float, float] | None = None

    def limits(self, sizes: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
        band_sizes, min_ratios, max_ratios = np.array(self.texts).T
        log_sizes = np.log(np.maximum(sizes, 1))
        return np.interp(log_sizes, np.log(band_sizes), min_ratios), np.interp(
            log_sizes, np.log(band_sizes), max_ratios
        )


@dataclass(frozen=True)
class QualityRules:
    """Settings for quality filtering and band fitting.

    A fitted band extends ``max_deviations`` deviations on each side of the median. The deviation has a floor of
    ``min_deviation_share`` times the median.

    Fitting a band requires ``min_texts`` distinct texts. If the corpus is too small to fit any, ``bands`` is used
    instead. It has the format of ``CompressionBands.texts``, and its defaults allow for prose in any writing
    system. Base64 compresses to a ratio just over 0.75.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = (
        (16, 0.60, 2.00),
        (256, 0.36, 1.00),
        (1_024, 0.27, 0.80),
        (2_048, 0.24, 0.75),
        (16_384, 0.17, 0.68),
        (65_536, 0.14, 0.65),
    )
    chunk_bytes: int = 2_048
    max_bad_chunk_share: float = 0.3
    level: int = 3
    max_deviations: float = 3.5
    min_deviation_share: float = 0.02
    min_texts: int = 20


def fit_compression_bands(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> dict[int, CompressionBands]:
    """Fit bands, keyed by bytes per character, to all distinct texts that pass the word checks.

    Only a histogram is collected to the driver. Its size depends on the range of lengths and ratios, not on corpus size.
    """

    def measure_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_ratio_stats(text_slice, rules)
                for _, text_slice in arrays.iter_text_slices(texts)
            ]
        )

    # Mark the UDF as nondeterministic so that the filter below doesn't make Spark compress every text twice.
    ratio_stats = arrow_udf(
        measure_batch, from_arrow_type(_RATIOS_TYPE)
    ).asNondeterministic()("text")
    length_bin = floor(log2(octet_length("text")) * _CLASSES_PER_DOUBLING)
    text_ratios = (
        docs.select(
            xxhash64("text").alias("hash"),
            length_bin.alias("length"),
            ratio_stats.alias("found"),
        )
        .where("NOT found.base_failed")
        .select(
            "hash",
            "length",
            "found.width",
            array_prepend("found.chunks", col("found.ratio")).alias("ratios"),
        )
        .distinct()
    )
    # Each text's chunks have a total weight of 1, so that a few long texts can't dominate the band.
    is_chunk = col("index") > 0
    histogram = (
        text_ratios.select(
            "width",
            "length",
            size("ratios").alias("n"),
            posexplode("ratios").alias("index", "ratio"),
        )
        .groupBy(
            "width",
            when(is_chunk, _CHUNK_CLASS).otherwise(col("length")).alias("length"),
            F.round(col("ratio") / _RATIO_STEP).alias("steps"),
        )
        .agg(
            F.round(
                F.sum(when(is_chunk, try_divide(lit(1), col("n") - 1)).otherwise(1.0)),
                6,
            ).alias("votes")
        )
    )
    stats_by_width: dict[int, dict[int, tuple[float, float]]] = {}
    for (width, length_bin), rows in groupby(
        sorted(histogram.collect()), lambda row: row[:2]
    ):
        ratios, weights = np.array(
            [(row.steps * _RATIO_STEP, row.votes) for row in rows]
        ).T
        if round(weights.sum()) >= rules.min_texts:
            median = _weighted_median(ratios, weights)
            deviation = max(
                _MAD_SCALE * _weighted_median(abs(ratios - median), weights),
                rules.min_deviation_share * median,
            )
            stats_by_width.setdefault(width, {})[length_bin] = (
                median,
                rules.max_deviations * deviation,
            )
    return {
        width: _build_bands(bin_stats, rules)
        for width, bin_stats in stats_by_width.items()
    }


def measure_quality(
    text: Column | str,
    rules: QualityRules = QualityRules(),
    learned: Mapping[int, CompressionBands] | None = None,
) -> Column:
    """Return a struct column of quality metrics for the full text.

    Uses the ``learned`` bands from ``fit_compression_bands`` where available, falling back to ``rules.bands``.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words, and ``SYMBOLS`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that occurs more than once.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``ratio``: compressed size divided by original size.
    - ``repetitive_share``, ``incompressible_share``: fractions of chunks below and above their band. The last
      chunk is aligned to the end of the text, so all chunks have the same size.
    - ``kept``: whether the text passes. If not, ``reason`` is too_short, repeated_words, repetitive,
      incompressible or bad_chunks.

    Null or empty text has zero counts and a null ratio, and is rejected as too_short. Band limits are inclusive.
    """

    def measure_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_metrics(text_slice, rules, learned or {})
                for _, text_slice in arrays.iter_text_slices(texts)
            ]
        )

    return arrow_udf(measure_batch, from_arrow_type(_METRICS_TYPE))(text)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit bands to all rows and return the rows that pass the quality checks, unchanged. No text is shuffled."""
    return docs.where(
        measure_quality("text", rules, fit_compression_bands(docs, rules))["kept"]
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    return float(
        values[order][np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]
    )


def _build_bands(
    bin_stats: Mapping[int, tuple[float, float]], rules: QualityRules
) -> CompressionBands:
    """Build bands from the (median, margin) of each bin that has enough texts."""
    limits = {
        length_bin: (median - margin, median + margin)
        for length_bin, (median, margin) in bin_stats.items()
    }
    chunk_limits = limits.pop(_CHUNK_CLASS, None)
    if not limits:
        return CompressionBands(rules.bands, chunk_limits)

    def score_outlier(length_bin: int) -> float:
        near_bin, far_bin = sorted(
            limits.keys() - {length_bin},
            key=lambda other: (abs(other - length_bin), other),
        )[:2]
        (median, margin), (far_median, far_margin) = (
            bin_stats[near_bin],
            bin_stats[far_bin],
        )
        expected = median + (far_median - median) * (length_bin - near_bin) / (
            far_bin - near_bin
        )
        return abs(bin_stats[length_bin][0] - expected) / max(
            min(margin, far_margin), _RATIO_STEP
        )

    # A single template can dominate a bin and pull its median off the trend. Drop it and use its neighbours' limits.
    while (
        len(limits) > 3
        and score_outlier(worst_bin := max(limits, key=score_outlier)) > 1
    ):
        del limits[worst_bin]
    fitted = [
        (2 ** ((length_bin + 0.5) / _CLASSES_PER_DOUBLING), *limits[length_bin])
        for length_bin in sorted(limits)
    ]

    # Extrapolate beyond the fitted lengths by widening the band along the trend, in proportion to the default bands.
    defaults, (min_size, first_low, first_high), (max_size, last_low, last_high) = (
        CompressionBands(rules.bands),
        fitted[0],
        fitted[-1],
    )
    shorter = [
        (n, first_low, first_high * high / defaults.limits(min_size)[1])
        for n, _, high in defaults.texts
        if n < min_size
    ]
    longer = [
        (n, last_low * low / defaults.limits(max_size)[0], last_high)
        for n, low, _ in defaults.texts
        if n > max_size
    ]
    return CompressionBands((*shorter, *fitted, *longer), chunk_limits)


def _compute_ratio_stats(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words = arrays.tokenize_words(texts)
    failures = _word_check_failures(
        np.diff(words.offsets), _count_repeated_words(words), rules
    )
    ratios, chunk_ratios, chunk_offsets = _compression_ratios(
        texts.cast(pa.large_binary()).to_pylist(), rules
    )
    columns = [
        failures["too_short"] | failures["repeated_words"],
        _bytes_per_character(*arrays.text_bytes(texts)),
        ratios,
        pa.ListArray.from_arrays(chunk_offsets.astype(np.int32), chunk_ratios),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_RATIOS_TYPE))


def _compute_metrics(
    texts: pa.Array, rules: QualityRules, learned: Mapping[int, CompressionBands]
) -> pa.StructArray:
    data, offsets = arrays.text_bytes(texts)
    encoded = texts.cast(pa.large_binary()).to_pylist()
    words = arrays.tokenize_words(texts)
    n_words = np.diff(words.offsets)
    n_repeat_words = _count_repeated_words(words)
    ratios, chunk_ratios, chunk_offsets = _compression_ratios(encoded, rules)

    widths = _bytes_per_character(data, offsets)
    min_ratios, max_ratios, min_chunk_ratios, max_chunk_ratios = np.zeros(
        (4, len(texts))
    )
    for width in set(widths.tolist()):
        bands = learned.get(width, CompressionBands(rules.bands))
        width_mask = widths == width
        min_ratios[width_mask], max_ratios[width_mask] = bands.limits(
            np.diff(offsets)[width_mask]
        )
        min_chunk_ratios[width_mask], max_chunk_ratios[width_mask] = (
            bands.chunks or bands.limits(rules.chunk_bytes)
        )
    row_idx = arrays.offsets_to_row_indices(chunk_offsets)
    n_chunks = np.maximum(np.diff(chunk_offsets), 1)
    repetitive_share = (
        arrays.row_sums(chunk_ratios < min_chunk_ratios[row_idx], chunk_offsets)
        / n_chunks
    )
    incompressible_share = (
        arrays.row_sums(chunk_ratios > max_chunk_ratios[row_idx], chunk_offsets)
        / n_chunks
    )

    failures = {
        **_word_check_failures(n_words, n_repeat_words, rules),
        "repetitive": ratios < min_ratios,
        "incompressible": ratios > max_ratios,
        "bad_chunks": repetitive_share + incompressible_share
        > rules.max_bad_chunk_share,
    }
    reason = np.select(list(failures.values()), list(failures), "")
    columns = [
        n_words,
        arrays.row_sums(
            arrays.is_utf8_start_byte(data) & ~arrays.is_space(data), offsets
        ),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded],
        [_count_duplicate_lines(text) for text in encoded],
        n_repeat_words,
        failures["too_short"] | failures["repeated_words"],
        reason == "",
        pa.array(reason, mask=reason == ""),
        pa.array(ratios, mask=np.isnan(ratios)),
        repetitive_share,
        incompressible_share,
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_METRICS_TYPE))


def _word_check_failures(
    n_words: np.ndarray, n_repeat_words: np.ndarray, rules: QualityRules
) -> dict[str, np.ndarray]:
    return {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
    }


def _bytes_per_character(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n_chars = arrays.row_sums(arrays.is_utf8_start_byte(data), offsets)
    return np.rint(np.diff(offsets) / np.maximum(n_chars, 1)).astype(np.int64)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: arrays.Words) -> np.ndarray:
    positions = np.flatnonzero(
        arrays.count_remaining_words(words) >= REPEAT_WINDOW_WORDS
    )
    text_salts = arrays.mix64(arrays.offsets_to_row_indices(words.offsets)[positions])
    salted_hashes = (
        arrays.ngram_hashes(words, REPEAT_WINDOW_WORDS, positions) ^ text_salts
    )
    codes = pa.array(salted_hashes).dictionary_encode().indices.to_numpy()
    repeat_starts = positions[np.bincount(codes)[codes] > 1]
    covered = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        covered[repeat_starts + offset] = True
    return arrays.row_sums(covered, words.offsets)


def _compression_ratios(
    texts: list[bytes], rules: QualityRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text ratios, flattened chunk ratios and chunk offsets. Texts that fit in one chunk get no chunk ratios."""
    compress = zstandard.ZstdCompressor(
        level=rules.level, write_content_size=False
    ).compress
    chunk_size = rules.chunk_bytes
    ratios, chunk_ratios, offsets = [], [], [0]
    for text in texts:
        ratios.append(len(compress(text)) / len(text) if text else np.nan)
        if len(text) > chunk_size:
            starts = [
                *range(0, len(text) - chunk_size, chunk_size),
                len(text) - chunk_size,
            ]
            chunk_ratios += [
                len(compress(text[start : start + chunk_size])) / chunk_size
                for start in starts
            ]
        offsets.append(len(chunk_ratios))
    return np.array(ratios), np.array(chunk_ratios, np.float64), np.array(offsets)
