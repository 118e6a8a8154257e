"""Detect and remove passages that are exact or near duplicates of text in an earlier document.

Seeds are the minimizers of a text's word n-grams. Each occurrence of a seed is linked to the seed's first
occurrence, so the number of candidate pairs is linear, not quadratic, in the documents that share a passage.
Each pair's matches, even if there is only one, are chained and aligned (see ``chaining``), unless
``screening`` proves that they cannot be part of a passage.

A seed may first occur in an otherwise unrelated text, so each occurrence is also linked to the first one with
the same ``min_words`` words of context. This guarantees that exact duplicates of ``min_words + window - 1`` words
are found. Shorter or edited duplicates are found if their source has the first occurrence of one of their seeds.
In text that only repeats a few words, the detected boundaries may be off by half of ``min_words``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    col,
    collect_list,
    flatten,
    struct,
    substr,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cardsift.llm import arrays
from cardsift.llm.chaining import (
    Alignment,
    Match,
    align_chain,
    find_best_chains,
    merge_matches,
    min_shared_runs,
)
from cardsift.llm.corpus import (
    estimate_block_count,
    stored_result,
    select_unique_texts,
    apply_text_changes,
)
from cardsift.llm.screening import promising_pairs
from cardsift.sources.scratch import materialize

# Seed data is larger than the input text. It is shuffled in multiple passes to bound disk usage, and packed into
# buckets, one per ``_BUCKET_BYTES`` of input, to bound memory usage.
_NUM_PASSES = 4
_BUCKET_BYTES = 2**22

# ``context`` is the hash of the ``min_words`` words starting at the seed, or 0 if fewer words remain.
_SEED_DTYPE = np.dtype(
    [
        ("hash", np.uint64),
        ("context", np.uint32),
        ("at", np.int32),
        ("doc_id", np.int64),
    ]
)
_PAIR = ["doc_id", "source_doc_id"]
_MATCH = list(Match._fields)
_LINK_DTYPE = np.dtype(
    [*((name, np.int64) for name in _PAIR), *((name, np.int32) for name in _MATCH)]
)
_BUCKET_SCHEMA = pa.schema({"bucket": pa.int64(), "records": pa.binary()})
# ``is_doubtful`` is set on every match of a pair whose matches are all short and too far apart to chain.
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(_PAIR, pa.int64())
    | dict.fromkeys(_MATCH, pa.int32())
    | {"is_doubtful": pa.bool_()}
)
_SOURCE_SPAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_doc_id": pa.int64(),
        "chains": pa.list_(pa.list_(pa.list_(pa.int32()))),
        "source_from": pa.int32(),
        "source_words": pa.binary(),
    }
)
_PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys(
        [
            "doc_id",
            "start",
            "end",
            "first_word",
            "n_words",
            "source_doc_id",
            "source_first_word",
            "edits",
        ],
        pa.int64(),
    )
)


@dataclass(frozen=True)
class PassageRules:
    """Detection settings. A passage has at least ``min_words`` words and an edit rate of at most ``max_edit_share``.

    One seed of ``seed_words`` words is selected from every ``window`` consecutive positions. ``gap_cost`` is
    the penalty per skipped word in a chain, where each matched word scores 1.

    Editing every fifth word leaves no matching run longer than four words, so by default every 4-gram is a seed
    and every passage shares one with its source. Use sparser seeds only with a lower ``max_edit_share``.
    """

    min_words: int = 50
    max_edit_share: float = 0.2
    seed_words: int = 4
    window: int = 1
    gap_cost: float = 0.2

    @property
    def reach(self) -> int:
        """Maximum words an alignment extends past its seeds. Beyond that, other seeds and chains cover the passage."""
        return self.min_words + self.seed_words + self.window

    @property
    def min_runs(self) -> int:
        """Minimum number of word trigrams that a passage shares with its source."""
        return max(min_shared_runs(self.min_words, self.max_edit_share), 0)


@stored_result
def repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return one row per passage that duplicates text from a document with a lower ID.

    The columns are ``doc_id``; ``start`` and ``end`` (code points, end exclusive); ``first_word`` and ``n_words``;
    ``source_doc_id`` and ``source_first_word``; and ``edits``, the edit count between passage and source.

    Word comparison ignores ASCII case. Passages may overlap but are never nested. Among identical spans, the
    one with the fewest edits is kept, with ties broken by lowest source ID. Null, empty and short texts produce
    no rows, and repetition within a single document is ignored.
    """
    texts = select_unique_texts(docs)
    pairs = _matches_by_pair(texts, rules)
    # Both sides of these joins scale with the corpus, so avoid broadcasting either.
    sources = texts.withColumnRenamed("doc_id", "source_doc_id").hint("merge")
    chain_fn = partial(_chain_batches, rules=rules)
    source_spans = materialize(
        pairs.join(sources, "source_doc_id").mapInArrow(
            chain_fn, from_arrow_schema(_SOURCE_SPAN_SCHEMA)
        )
    )
    spans_by_doc = source_spans.groupBy("doc_id").agg(
        collect_list(struct(*_SOURCE_SPAN_SCHEMA.names[1:])).alias("stretches")
    )
    align_fn = partial(_passage_batches, rules=rules)
    return spans_by_doc.join(texts.hint("merge"), "doc_id").mapInArrow(
        align_fn, from_arrow_schema(_PASSAGE_SCHEMA)
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the spans found by ``repeated_passages`` from each document. Other texts and columns are unchanged."""
    removals = passages.groupBy("doc_id").agg(
        array_sort(collect_list(struct("start", "end"))).alias("change")
    )

    def remove_spans(text: Column, spans: Column) -> Column:
        # Passages are never nested, so sorting by start also sorts by end.
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.length(text))
        return array_join(
            zip_with(
                starts, ends, lambda start, end: substr(text, start + 1, end - start)
            ),
            "",
        )

    return apply_text_changes(docs, removals, remove_spans)


@stored_result
def _matches_by_pair(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Collect the ``matches`` of each (``doc_id``, ``source_doc_id``) pair that may share a passage."""
    buckets = estimate_block_count(texts, _BUCKET_BYTES)
    matches = _find_matches(texts, rules, buckets)
    weak_matches = matches.where("is_doubtful")
    screened_pairs = promising_pairs(
        weak_matches,
        texts,
        rules.reach,
        rules.min_runs,
        turn_bytes=buckets * _BUCKET_BYTES,
    )
    candidates = matches.where("NOT is_doubtful").unionByName(
        weak_matches.join(screened_pairs.hint("shuffle_hash"), _PAIR, "semi")
    )
    return (
        candidates.repartition(*_PAIR)
        .groupBy(_PAIR)
        .agg(flatten(collect_list(array(_MATCH))).alias("matches"))
    )


@stored_result
def _find_matches(texts: DataFrame, rules: PassageRules, buckets: int) -> DataFrame:
    def apply_per_bucket(
        packed: DataFrame, func: Callable[[pa.Table], pa.Table], schema: pa.Schema
    ) -> DataFrame:
        return (
            packed.repartition(buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(func, from_arrow_schema(schema))
        )

    def build_links(turn: int) -> DataFrame:
        seed_fn = partial(_seed_batches, rules=rules, turn=turn, buckets=buckets)
        seeds = texts.mapInArrow(seed_fn, from_arrow_schema(_BUCKET_SCHEMA))
        return materialize(
            apply_per_bucket(
                seeds,
                lambda bucket: _link_seeds(bucket, rules, buckets),
                _BUCKET_SCHEMA,
            )
        )

    links = reduce(DataFrame.union, map(build_links, range(_NUM_PASSES)))

    def build_matches(turn: int) -> DataFrame:
        pass_links = links.where(col("bucket") % _NUM_PASSES == turn)
        return materialize(
            apply_per_bucket(
                pass_links, lambda bucket: _merge_links(bucket, rules), _MATCH_SCHEMA
            )
        )

    return reduce(DataFrame.union, map(build_matches, range(_NUM_PASSES)))


def _serialize_buckets(
    records: np.ndarray, hashes: np.ndarray, buckets: int
) -> pa.RecordBatch:
    bucket_ids = (hashes % buckets).astype(np.min_scalar_type(buckets))
    records, sizes = records.take(np.argsort(bucket_ids, kind="stable")), np.bincount(
        bucket_ids
    )
    nonempty = np.flatnonzero(sizes)
    offsets = arrays.counts_to_offsets(sizes)
    return pa.record_batch(
        [nonempty, [records[offsets[i] : offsets[i + 1]].tobytes() for i in nonempty]],
        _BUCKET_SCHEMA,
    )


def _deserialize_bucket(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(bucket["records"].to_pylist()), dtype)


def _seed_batches(
    batches: Iterator[pa.RecordBatch], rules: PassageRules, turn: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        doc_ids = batch["doc_id"].to_numpy()
        slices = arrays.iter_text_slices(batch["text"])
        seeds = np.concatenate(
            [
                _extract_seeds(doc_ids[rows], texts, rules, turn)
                for rows, texts in slices
            ]
        )
        yield _serialize_buckets(seeds, seeds["hash"] // _NUM_PASSES, buckets)


def _extract_seeds(
    doc_ids: np.ndarray, texts: pa.Array, rules: PassageRules, turn: int
) -> np.ndarray:
    words = arrays.tokenize_words(pc.ascii_lower(texts))
    positions, hashes = _minimizers(words, rules)
    pass_idx = np.flatnonzero(hashes % _NUM_PASSES == turn)
    positions = positions[pass_idx]
    seeds = np.empty(len(pass_idx), _SEED_DTYPE)
    row_idx = arrays.offsets_to_row_indices(words.offsets)[positions]
    seeds["hash"], seeds["doc_id"], seeds["at"] = (
        hashes[pass_idx],
        doc_ids[row_idx],
        positions - words.offsets[row_idx],
    )
    context = np.maximum(
        _ngram_hashes_by_doubling(words.hashes, rules.min_words, positions).astype(
            np.uint32
        ),
        1,
    )
    seeds["context"] = context * (
        words.offsets[row_idx + 1] - positions >= rules.min_words
    )
    return seeds


def _ngram_hashes_by_doubling(
    hashes: np.ndarray, size: int, positions: np.ndarray
) -> np.ndarray:
    """Compute ``arrays.ngram_hashes`` by doubling, not word by word. Valid only for n-grams that end within their text."""
    unigrams = np.concatenate([hashes, np.zeros(size, np.uint64)])
    ngrams, length = unigrams, 1
    for bit in f"{size:b}"[1:]:
        ngrams = (
            ngrams[:-length]
            * np.uint64(pow(int(arrays.GOLDEN_RATIO_64), length, 2**64))
            + ngrams[length:]
        )
        length = 2 * length
        if bit == "1":
            ngrams = ngrams[:-1] * arrays.GOLDEN_RATIO_64 + unigrams[length:]
            length = length + 1
    return arrays.mix64(ngrams[positions])


def _link_seeds(bucket: pa.Table, rules: PassageRules, buckets: int) -> pa.Table:
    """Link each seed to its first occurrence and its first with the same context, if these are in earlier documents."""
    seeds = _deserialize_bucket(bucket, _SEED_DTYPE)
    _, codes, counts = np.unique(seeds["hash"], return_inverse=True, return_counts=True)
    shared_idx = np.flatnonzero(counts[codes] > 1)
    shared_idx = shared_idx[
        np.lexsort((seeds["at"][shared_idx], seeds["doc_id"][shared_idx]))
    ]
    doc_ids, positions, context = (
        seeds[name][shared_idx].astype(np.int64) for name in ("doc_id", "at", "context")
    )

    def find_first_indices(keys: np.ndarray) -> np.ndarray:
        _, unique_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
        return unique_idx[inverse]

    first_by_seed = find_first_indices(codes[shared_idx])
    first_by_context = find_first_indices(codes[shared_idx] << 32 | context)
    extra_idx = np.flatnonzero((context > 0) & (first_by_context != first_by_seed))
    target_idx = np.concatenate([np.arange(len(shared_idx)), extra_idx])
    source_idx = np.concatenate([first_by_seed, first_by_context[extra_idx]])
    has_earlier_source = doc_ids[source_idx] < doc_ids[target_idx]
    target_idx = target_idx[has_earlier_source]
    source_idx = source_idx[has_earlier_source]
    has_same_context = (context[target_idx] > 0) & (
        context[target_idx] == context[source_idx]
    )
    links = np.empty(len(target_idx), _LINK_DTYPE)
    links["doc_id"], links["at"] = doc_ids[target_idx], positions[target_idx]
    links["source_doc_id"], links["source_at"] = (
        doc_ids[source_idx],
        positions[source_idx],
    )
    links["length"] = np.where(has_same_context, rules.min_words, rules.seed_words)
    return pa.Table.from_batches(
        [_serialize_buckets(links, arrays.mix64(links["doc_id"]), buckets)]
    )


def _merge_links(bucket: pa.Table, rules: PassageRules) -> pa.Table:
    """Merge each pair's overlapping or adjacent links on the same diagonal into matches.

    The bucket must contain all links for its documents.
    """
    links = _deserialize_bucket(bucket, _LINK_DTYPE)
    links = links.take(
        np.lexsort(
            (
                links["at"],
                links["source_at"] - links["at"],
                *(links[name] for name in _PAIR),
            )
        )
    )
    pair_ids = _consecutive_group_ids(*(links[name] for name in _PAIR))
    starts = (
        _consecutive_group_ids(pair_ids, links["source_at"] - links["at"]) << 32
    ) + links["at"]
    ends = np.maximum.accumulate(starts + links["length"])
    is_boundary = np.concatenate([[True], starts[1:] > ends[:-1], [True]])
    matches, pair_ids = links[is_boundary[:-1]], pair_ids[is_boundary[:-1]]
    matches["length"] = ends[is_boundary[1:]] - starts[is_boundary[:-1]]

    matches = matches.take(np.lexsort((matches["at"], pair_ids)))
    positions = matches["at"]
    lengths = matches["length"]
    # A chain only crosses a gap whose penalty is less than its score so far. Allow one word of slack for rounding.
    can_chain = (pair_ids[1:] == pair_ids[:-1]) & (
        rules.gap_cost * (np.diff(positions) - lengths[:-1] - 1) < lengths[:-1]
    )
    is_strong = np.append(can_chain, False) | (lengths - 2 >= rules.min_runs)
    is_doubtful = np.bincount(pair_ids, is_strong)[pair_ids] == 0
    return pa.table(
        [
            *(np.ascontiguousarray(matches[name]) for name in _LINK_DTYPE.names),
            is_doubtful,
        ],
        _MATCH_SCHEMA,
    )


def _consecutive_group_ids(*columns: np.ndarray) -> np.ndarray:
    """Assign a group ID to each run of consecutive equal rows."""
    return arrays.counts_to_offsets(
        reduce(np.logical_or, (column[1:] != column[:-1] for column in columns))
    )


def _minimizers(
    words: arrays.Words, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the seeds with the minimum hash of some window within their text."""
    n_words = len(words.hashes)
    padding = np.zeros(rules.window - 1, np.uint64)
    hashes = arrays.ngram_hashes(words, rules.seed_words, np.arange(n_words))

    def reduce_windows(values: np.ndarray, ufunc: np.ufunc) -> np.ndarray:
        return reduce(
            ufunc, (values[shift : shift + n_words] for shift in range(rules.window))
        )

    window_min = reduce_windows(np.concatenate([hashes, padding]), np.minimum)
    remaining = arrays.count_remaining_words(words)
    window_min[remaining < rules.seed_words + rules.window - 1] = 0
    positions = np.flatnonzero(
        reduce_windows(np.concatenate([padding, window_min]), np.maximum) == hashes
    )

    # In short-period text, every repetition ties for the minimum. Keep the first and subsample from the run's end.
    step = np.diff(positions, append=n_words + rules.window)
    run_continues = (
        (step <= rules.window)
        & (step < remaining[positions])
        & (hashes[positions] == np.roll(hashes[positions], -1))
    )
    run_ends = positions[~run_continues]
    distance_to_end = run_ends[np.searchsorted(run_ends, positions)] - positions
    positions = positions[
        ~np.roll(run_continues, 1)
        | (distance_to_end % max(rules.min_words // 2, 1) < step)
    ]
    return positions, hashes[positions]


def _chain_batches(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    """Chain each pair's matches and emit one row per source span, with the chains that may align to it."""
    for batch in batches:
        for rows, texts in arrays.iter_text_slices(batch["text"]):
            sources = texts.dictionary_encode()
            words = arrays.tokenize_words(pc.ascii_lower(sources.dictionary))
            source_spans = []
            pair_columns = (
                batch[name][rows].to_pylist() for name in ("doc_id", "source_doc_id")
            )
            for *pair, flat_matches, code in zip(
                *pair_columns, batch["matches"][rows], sources.indices.to_pylist()
            ):
                source_hashes = words.hashes[
                    words.offsets[code] : words.offsets[code + 1]
                ]
                matches = merge_matches(
                    *flat_matches.values.to_numpy()
                    .astype(np.int64)
                    .reshape(-1, len(_MATCH))
                    .T
                )
                for start, end, chains in _group_by_source_span(
                    find_best_chains(matches, rules.gap_cost), rules.reach
                ):
                    source_spans.append(
                        (
                            *pair,
                            chains,
                            start,
                            source_hashes[start:end].astype(np.uint32).tobytes(),
                        )
                    )
            yield pa.RecordBatch.from_struct_array(
                pa.array(source_spans, pa.struct(_SOURCE_SPAN_SCHEMA))
            )


def _group_by_source_span(
    chains: list[list[Match]], max_extension: int
) -> list[tuple[int, int, list[list[Match]]]]:
    spans = []
    for chain in sorted(chains, key=lambda chain: chain[0].source_at):
        start = max(chain[0].source_at - max_extension, 0)
        end = 0
        span_chains = []
        if spans and start <= spans[-1][1]:
            start, end, span_chains = spans.pop()
        span_chains.append(chain)
        spans.append(
            (start, max(end, chain[-1].source_end + max_extension), span_chains)
        )
    return spans


def _passage_batches(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in arrays.iter_text_slices(batch["text"]):
            words = arrays.tokenize_words(pc.ascii_lower(texts))
            passages = []
            data, offsets = arrays.text_bytes(texts)
            char_offsets = arrays.counts_to_offsets(arrays.is_utf8_start_byte(data))
            for row, doc in enumerate(
                batch.select(["doc_id", "stretches"])[rows].to_pylist()
            ):
                doc_start, doc_end = words.offsets[row : row + 2]
                for passage, source_id in _align_passages(
                    doc["stretches"], words.hashes[doc_start:doc_end], rules
                ):
                    byte_span = [
                        words.starts[doc_start + passage.start],
                        words.ends[doc_start + passage.end - 1],
                    ]
                    char_span = char_offsets[byte_span] - char_offsets[offsets[row]]
                    word_extent = passage.start, passage.end - passage.start
                    passages.append(
                        (
                            doc["doc_id"],
                            *char_span,
                            *word_extent,
                            source_id,
                            passage.source_start,
                            passage.edits,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(
                pa.array(passages, pa.struct(_PASSAGE_SCHEMA))
            )


def _align_passages(
    source_spans: list[dict], hashes: np.ndarray, rules: PassageRules
) -> Iterator[tuple[Alignment, int]]:
    """Yield one document's passages with their source IDs, skipping chains already covered by a passage."""
    words = hashes.astype(np.uint32).tolist()
    passages = []
    passage_end = np.zeros(len(words), np.int64)
    chains = []
    for span in source_spans:
        source = (
            span["source_from"],
            np.frombuffer(span["source_words"], np.uint32).tolist(),
        )
        chains += [
            (-sum(n for *_, n in chain), span["source_doc_id"], chain, source)
            for chain in span["chains"]
        ]

    for _, source_doc_id, matches, (offset, source) in sorted(chains):
        chain = [
            Match(start, source_start - offset, length)
            for start, source_start, length in matches
        ]
        if passage_end[chain[0].at] >= chain[-1].end:
            continue
        # The 32-bit context hashes of a frequent seed can collide, in which case only the seed itself matches.
        for index, match in enumerate(chain):
            if (
                words[match.at : match.end]
                != source[match.source_at : match.source_end]
            ):
                chain[index] = match._replace(length=rules.seed_words)
        for passage in align_chain(
            chain, words, source, rules.max_edit_share, rules.reach, rules.min_words
        ):
            if passage.end - passage.start >= rules.min_words:
                passages.append(
                    (
                        passage._replace(source_start=passage.source_start + offset),
                        source_doc_id,
                    )
                )
                covered_ends = passage_end[passage.start : passage.end]
                np.maximum(covered_ends, passage.end, out=covered_ends)

    max_end = 0
    for passage, source in sorted(
        passages,
        key=lambda entry: (entry[0].start, -entry[0].end, entry[0].edits, entry[1]),
    ):
        if passage.end > max_end:
            max_end = passage.end
            yield passage, source
