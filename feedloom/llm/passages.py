"""Remove long passages that are exact or near duplicates of text in an earlier document.

1. *Seed.* Generate seeds at every word (:mod:`feedloom.llm.seeding`). Two texts that share 50 words at an identity
   of 0.8 share a seed in that span, and one seed is enough to trigger alignment.
2. *Join.* Join each seed to its first occurrence in the corpus, so a passage in n documents produces n - 1
   document pairs rather than all pairs.
3. *Chain.* Chain each pair's shared seeds in order, with gap penalties (:mod:`feedloom.llm.chaining`).
4. *Align.* Fetch only the text around each chain and align it word by word.
5. *Fall back to other documents.* The first document with a seed may contain only part of the passage. Join each
   uncovered seed to the earliest prior document that shares an exact or near-duplicate passage around it
   (:mod:`feedloom.llm.partners`), then chain and align those pairs too.

Texts are first deduplicated exactly and stored in a bucketed table, which later steps read without a shuffle.
Before steps 2, 3 and 5, text sketches prune candidates that cannot produce a passage
(:mod:`feedloom.llm.sketches`). Each step's shuffle files are deleted when it finishes.
Words are split on ASCII whitespace, with A-Z lowercased.
"""

import bisect
import itertools
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    crc32,
    exists,
    explode,
    floor,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_instr,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from feedloom.llm import chaining, partners, seeding, sketches
from feedloom.llm.batches import (
    build_struct_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    iter_slices,
    unique_column_name,
    buffers_to_strings,
    sanitized_text,
)
from feedloom.llm.seeding import SEED_WORDS
from feedloom.llm.spans import replace_spans
from feedloom.llm.words import WHITESPACE_SPLIT_TABLE, Words, mix64
from feedloom.operators import skew
from feedloom.workspace import (
    drop_working_table,
    materialize,
    materialize_bucketed,
    materialize_in_passes,
    eager_shuffle_cleanup,
)

MIN_WORDS_LOWER_BOUND = 23
# Maximum gap between consecutive seeds in a chain, and how far alignment extends past the outermost seeds.
MAX_GAP_WORDS = 64
MARGIN_WORDS = 64
# Text is fetched in tiles of this many words. Each tile is extracted once, however many chains need it.
TILE_WORDS = 64
# Maximum disk usage of one pass over the seeds, in bytes per byte of text.
SEED_PASS_SHARE = 1.5

_WORD_PATTERN = re.compile(r"\S+", re.ASCII)
_PASSAGE_FIELDS = (
    "start",
    "end",
    "n_words",
    "source_id",
    "source_start",
    "source_end",
    "identity",
)
_EXTENT_FIELDS = dict.fromkeys(
    ["start", "end", "first_word", "n_words", "source_start", "source_end"], pa.int64()
)
_ALIGNMENTS_TYPE = pa.list_(pa.struct({**_EXTENT_FIELDS, "identity": pa.float64()}))


def find(docs: DataFrame, min_words: int = 50, min_identity: float = 0.8) -> DataFrame:
    """Add ``passages``: spans of at least ``min_words`` words that also appear in a document with a lower id.

    Each passage is (start, end, n_words, source_id, source_start, source_end, identity). Identity is the fraction
    of words that need no edit, and is at least ``min_identity``. Passages are sorted and may overlap.
    Each starts and ends with a seed or three matching words. Below the default length or identity, a passage
    is detected only if it happens to contain a seed.
    The first document containing a passage keeps it, and repeats within a single text are ignored.

    Null ids sort first. Different texts with the same id are separate documents, ordered by hash.
    Rows with the same id and text are treated as one document and get the same result.
    """
    if min_words < MIN_WORDS_LOWER_BOUND or not 0 < min_identity <= 1:
        raise ValueError(
            f"passages need {MIN_WORDS_LOWER_BOUND} words or more, and an identity up to 1"
        )
    with eager_shuffle_cleanup(docs.sparkSession):
        texts = materialize_bucketed(_deduplicate_texts(docs), "texts", "holder")
        aligned = _compute_alignments(texts, min_words, min_identity)

    passages = aligned.groupBy("holder").agg(
        sort_array(collect_set(struct(*_PASSAGE_FIELDS))).alias("passages")
    )
    passages = passages.withColumn("passages", _drop_nested_passages(col("passages")))
    key_col, original_col, hash_col = (
        unique_column_name(docs, name) for name in ("holder", "original", "text_hash")
    )
    originals = texts.join(passages, "holder", "left").select(
        "holder", struct("doc_id", "digest", "passages")
    )
    hashed = docs.withColumn(hash_col, xxhash64(sanitized_text()))
    joined = hashed.join(
        originals.toDF(key_col, original_col),
        col(hash_col).eqNullSafe(col(key_col)),
        "left",
    )
    return joined.withColumn(
        "passages", _resolve_row_passages(col(original_col), min_words)
    ).drop(key_col, original_col, hash_col)


def remove_passages(
    docs: DataFrame, min_words: int = 50, min_identity: float = 0.8
) -> DataFrame:
    """Run :func:`find` and remove the passages from ``text``. Offsets refer to the original texts."""
    return find(docs, min_words, min_identity).withColumn(
        "text", replace_spans("passages")
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct text with its hash (``holder``), checksum (``digest``) and lowest id.

    Duplicates are dropped early, within each task.
    """
    texts = docs.select("doc_id", sanitized_text().alias("text")).withColumn(
        "holder", xxhash64("text")
    )
    row_number = F.row_number().over(Window.partitionBy("holder").orderBy("doc_id"))
    return (
        texts.withColumn("copy", row_number)
        .where("copy = 1")
        .withColumn("digest", crc32("text"))
        .drop("copy")
    )


def _compute_alignments(
    texts: DataFrame, min_words: int, min_identity: float
) -> DataFrame:
    """Materialize the passages of all distinct texts. Large shuffles run in passes of roughly the corpus size."""
    sketched = materialize(sketches.of(texts), "sketches")
    n_bytes, n_words = (
        total or 0 for total in sketched.agg(F.sum("n_bytes"), F.sum("n_words")).first()
    )
    tile_bytes = TILE_WORDS * n_bytes // max(n_words, 1)

    def align_anchors(anchors: DataFrame) -> DataFrame:
        pairs = _find_candidate_pairs(anchors, sketched, min_words, min_identity)
        n_tiles = pairs.agg(F.sum(size("tiles") + size("source_tiles"))).first()[0] or 0

        def build_pass(index: int, n_passes: int) -> DataFrame:
            return _align_pairs(
                pairs.where(pmod("holder", lit(n_passes)) == index),
                texts,
                min_words,
                min_identity,
            )

        # Each tile is shuffled twice: once to join with its requests and once to group by pair.
        passages = materialize_in_passes(
            build_pass, "passages", 2 * n_tiles * tile_bytes, n_bytes
        )
        drop_working_table(pairs)
        return passages

    anchors = seeding.find_anchors(texts, sketched, int(SEED_PASS_SHARE * n_bytes))
    aligned = align_anchors(anchors)
    aligned = aligned.union(
        align_anchors(
            _find_fallback_anchors(
                texts, sketched, anchors, aligned, min_words, min_identity
            )
        )
    )
    drop_working_table(anchors)
    drop_working_table(sketched)
    return aligned


def _drop_nested_passages(passages: Column) -> Column:
    """Drop passages contained in one from an earlier source, or in a longer one from the same source."""

    def subsumes(outer: Column, inner: Column) -> Column:
        ranks = [
            struct(p["source_id"], -p["n_words"], -p["identity"], p["source_start"])
            for p in (outer, inner)
        ]
        return (
            (outer["start"] <= inner["start"])
            & (inner["end"] <= outer["end"])
            & (ranks[0] < ranks[1])
        )

    return F.filter(
        passages, lambda inner: ~exists(passages, lambda outer: subsumes(outer, inner))
    )


def _resolve_row_passages(original: Column, min_words: int) -> Column:
    """Return the passages found for a row's text, or the whole text if an exact duplicate has a lower id."""
    text = sanitized_text()
    start = (regexp_instr(text, lit(_WORD_PATTERN.pattern)) - 1).cast("bigint")
    end = start + length(btrim(text, lit(string.whitespace)))
    values = (
        start,
        end,
        regexp_count(text, lit(_WORD_PATTERN.pattern)),
        original["doc_id"],
        start,
        end,
        lit(1.0),
    )
    full_span = array(
        struct(
            *(
                value.alias(name)
                for name, value in zip(_PASSAGE_FIELDS, values, strict=True)
            )
        )
    )
    dup_passages = F.filter(full_span, lambda passage: passage["n_words"] >= min_words)
    passages = when(
        col("doc_id").eqNullSafe(original["doc_id"]), original["passages"]
    ).otherwise(dup_passages)
    return coalesce(when(crc32(text) == original["digest"], passages), array())


def _find_fallback_anchors(
    texts: DataFrame,
    sketched: DataFrame,
    anchors: DataFrame,
    aligned: DataFrame,
    min_words: int,
    min_identity: float,
) -> DataFrame:
    """Return anchors from each uncovered seed to the earliest prior document that shares a passage around it."""
    # In a passage of twice the minimum length, at least one half also qualifies as a passage.
    radius = 2 * min_words
    schema = anchors.select("holder", "at", "source_id", "source", "source_at").schema
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf("array<struct<seed:bigint,at:int,open:boolean,around:binary>>")
    def extract_contexts(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, holders, positions in batches:
            for chunk in iter_slices(batch):
                words = Words(batch[chunk], WHITESPACE_SPLIT_TABLE)
                text_idx = positions[chunk].value_parent_indices().to_numpy()
                seed, position, is_uncovered = positions[chunk].flatten().flatten()
                context = _extract_context_hashes(
                    words,
                    holders[chunk].to_numpy(),
                    text_idx,
                    position.to_numpy(),
                    radius,
                )
                yield build_struct_lists(
                    text_idx,
                    len(words.counts),
                    seed=seed,
                    at=position,
                    open=is_uncovered,
                    around=context,
                )

    def match_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, group in itertools.groupby(rows, lambda row: row[2]):
            ids, holders, _, positions, is_uncovered, contexts = zip(*group)
            words = np.frombuffer(b"".join(contexts), np.uint32).reshape(
                len(positions), -1
            )
            first_rows: dict[int, int] = {}
            n_earlier = (
                np.array(
                    [
                        first_rows.setdefault(holder, row)
                        for row, holder in enumerate(holders)
                    ]
                )
                * is_uncovered
            )
            anchor_rows = [
                (
                    holders[target],
                    positions[target] + i - radius,
                    ids[source],
                    holders[source],
                    positions[source] + j - radius,
                )
                for target, source, match in partners.find_earliest_matches(
                    words, n_earlier, min_words, min_identity
                )
                for i, j in [
                    (match.start, match.other_start),
                    (radius, radius),
                    (match.end - 1, match.other_end - 1),
                ]
            ]
            if anchor_rows:
                yield pa.record_batch(list(map(list, zip(*anchor_rows))), arrow_schema)

    # A seed with two occurrences has no other candidate to try, and a numbered seed always accompanies its plain form.
    anchors = anchors.where("places > 2 AND seed % 2 = 0")
    uncovered = materialize(
        _filter_uncovered_anchors(anchors, aligned).select("seed", "holder", "at"),
        "doubts",
    )
    seeds = uncovered.select("seed").distinct()
    flagged = uncovered.withColumn("open", lit(True))
    matched = skew.lookup_join(
        anchors.select(*uncovered.columns),
        seeds.hint("shuffle_hash"),
        ["seed"],
        "left_semi",
    )
    occurrences = matched.join(
        flagged.hint("shuffle_hash"), uncovered.columns, "left"
    ).fillna({"open": False})
    occurrences = materialize(occurrences, "occurrences")
    candidates = sketches.filter_candidate_occurrences(
        occurrences, sketched, radius, min_words, min_identity
    )
    seed_positions = candidates.groupBy("holder").agg(
        collect_set(struct("seed", "at", "open")).alias("places")
    )
    return (
        texts.join(materialize(seed_positions, "places").hint("shuffle_hash"), "holder")
        .select(
            "doc_id", "holder", inline(extract_contexts("text", "holder", "places"))
        )
        .repartition(
            int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "seed"
        )
        .sortWithinPartitions("seed", "doc_id", "holder", "at")
        .mapInArrow(match_occurrences, schema)
        .distinct()
    )


def _extract_context_hashes(
    words: Words,
    holders: np.ndarray,
    text_idx: np.ndarray,
    positions: np.ndarray,
    radius: int,
) -> pa.Array:
    """Return 32-bit hashes of the ``radius`` words on either side of each position, with distinct padding per text."""
    offsets = lengths_to_offsets(words.counts + 2 * radius)
    word_idx = np.arange(len(words.text))
    padded = mix64(
        (holders[offsets_to_parent_indices(offsets)] + np.arange(offsets[-1])).view(
            np.uint64
        )
    ).astype(np.uint32)
    padded[word_idx + (2 * words.text + 1) * radius] = words.hashes(word_idx, 1).astype(
        np.uint32
    )
    contexts = np.lib.stride_tricks.sliding_window_view(padded, 2 * radius)[
        offsets[text_idx] + positions
    ]
    return buffers_to_strings(
        contexts.ravel(), np.arange(len(positions) + 1) * 2 * radius * contexts.itemsize
    )


def _filter_uncovered_anchors(anchors: DataFrame, aligned: DataFrame) -> DataFrame:
    """Return the cross-document anchors not covered by any passage found so far."""
    first = col("first_word")
    last = col("first_word") + col("n_words") - SEED_WORDS
    # Include the tile in the join key to avoid a cross product of a very long text's anchors and passages.
    tiles = explode(sequence(_tile_index(first), _tile_index(last))).alias("tile")
    extents = aligned.select(
        col("holder").alias("owner"), "first_word", "n_words", tiles
    )
    same_tile = (col("holder") == col("owner")) & (
        _tile_index(col("at")) == col("tile")
    )
    cross_doc = anchors.where(col("holder") != col("source"))
    return cross_doc.join(
        extents.hint("shuffle_hash"),
        same_tile & col("at").between(first, last),
        "left_anti",
    )


def _tile_index(position: Column) -> Column:
    return floor(position / TILE_WORDS)


def _find_candidate_pairs(
    anchors: DataFrame, sketched: DataFrame, min_words: int, min_identity: float
) -> DataFrame:
    """Return document pairs that may share a passage, each with a pair id, seed positions and surrounding tiles."""

    @arrow_udf(
        "struct<ats:array<int>,source_ats:array<int>,tiles:array<bigint>,source_tiles:array<bigint>>"
    )
    def unpack_anchors(packed: pa.Array) -> pa.Array:
        pair_idx = packed.value_parent_indices().to_numpy()
        positions = np.divmod(packed.flatten().to_numpy(), 1 << 32)
        fields = [
            *((pair_idx, pos.astype(np.int32)) for pos in positions),
            *(_find_nearby_tiles(pair_idx, pos) for pos in positions),
        ]
        row_idx = np.arange(len(packed) + 1)
        lists = [
            pa.ListArray.from_arrays(np.searchsorted(parents, row_idx), values)
            for parents, values in fields
        ]
        return pa.StructArray.from_arrays(
            lists, ["ats", "source_ats", "tiles", "source_tiles"]
        )

    # Each seed has one source, so a pair's anchor count is bounded by the number of seeds in its holder text.
    packed_positions = shiftleft(col("at").cast("bigint"), 32) + col("source_at")
    linked = (
        anchors.where(col("holder") != col("source"))
        .groupBy("holder", "source", "source_id")
        .agg(sort_array(array_distinct(collect_list(packed_positions))).alias("shared"))
        .select(
            "holder", "source", "source_id", inline(array(unpack_anchors("shared")))
        )
    )
    pairs = linked = materialize(linked, "linked")
    for key, prefix in (("source", "source_"), ("holder", "")):
        slices = transform(
            f"{prefix}tiles",
            lambda tile: sketches.slice_sketch(tile * TILE_WORDS, lit(TILE_WORDS)),
        )
        lookup = sketched.select(col("holder").alias(key), "sketch").hint(
            "shuffle_hash"
        )
        pairs = (
            skew.lookup_join(pairs, lookup, [key])
            .withColumn(f"{prefix}pieces", slices)
            .drop("sketch")
        )
    candidates = pairs.where(
        sketches.may_share_passage("pieces", "source_pieces", min_words, min_identity)
    )
    pairs = candidates.drop("pieces", "source_pieces").withColumn(
        "pair", monotonically_increasing_id()
    )
    pairs = materialize(pairs, "pairs")
    drop_working_table(linked)
    return pairs


def _find_nearby_tiles(
    pair_idx: np.ndarray, pos: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (pair, tile) indices that overlap the seeds at ``pos`` or their margins."""
    first = np.maximum(pos - MARGIN_WORDS, 0) // TILE_WORDS
    last = (pos + SEED_WORDS + MARGIN_WORDS) // TILE_WORDS
    steps = np.arange((last - first).max(initial=0) + 1)
    keys = np.sort(
        (
            pair_idx[:, None] << 32 | np.minimum(first[:, None] + steps, last[:, None])
        ).ravel(),
        kind="stable",
    )
    return np.divmod(keys[np.diff(keys, prepend=-1) != 0], 1 << 32)


def _scalar_to_list(cell: pa.ListScalar) -> list[int]:
    return cell.values.to_numpy().tolist()


def _align_pairs(
    pairs: DataFrame, texts: DataFrame, min_words: int, min_identity: float
) -> DataFrame:
    """Align each pair along its seed chains and return every passage's holder, source id and span in both texts."""

    def tile_request(key_col: str, tiles_col: str) -> Column:
        is_target = lit(key_col == "holder").alias("own")
        return struct(
            is_target, col(key_col).alias("holder"), col(tiles_col).alias("tiles")
        )

    def collect_tiles(is_target: bool) -> Column:
        return sort_array(
            collect_list(
                when(col("own") == is_target, struct("tile", "offset", "piece"))
            )
        )

    @arrow_udf(from_arrow_type(_ALIGNMENTS_TYPE))
    def align(
        target_pos: pa.Array, source_pos: pa.Array, targets: pa.Array, sources: pa.Array
    ) -> pa.Array:
        rows = zip(
            map(_scalar_to_list, target_pos),
            map(_scalar_to_list, source_pos),
            map(_Excerpt, targets),
            map(_Excerpt, sources),
        )
        return pa.array(
            [list(_iter_passages(*row, min_words, min_identity)) for row in rows],
            _ALIGNMENTS_TYPE,
        )

    sides = inline(
        array(tile_request("holder", "tiles"), tile_request("source", "source_tiles"))
    )
    requests = pairs.select("pair", sides).select(
        "pair", "own", "holder", explode("tiles").alias("tile")
    )
    fetched = skew.lookup_join(requests, _tiles(texts, requests), ["holder", "tile"])
    excerpts = fetched.groupBy("pair").agg(
        collect_tiles(True).alias("own"), collect_tiles(False).alias("other")
    )
    alignments = inline(align("ats", "source_ats", "own", "other"))
    return pairs.join(excerpts, "pair").select("holder", "source_id", alignments)


def _tiles(texts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ``offset`` and text (``piece``, with trailing whitespace) of each requested (holder, tile)."""
    tile_type = pa.list_(
        pa.struct({"tile": pa.int64(), "offset": pa.int64(), "piece": pa.string()})
    )

    @arrow_udf("array<struct<tile:bigint,offset:bigint,piece:string>>")
    def extract_tiles(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, requested in batches:
            for chunk in iter_slices(batch):
                words, strings = (
                    Words(batch[chunk], WHITESPACE_SPLIT_TABLE),
                    batch[chunk].to_pylist(),
                )
                tile, text_idx = (
                    requested[chunk].flatten().to_numpy(),
                    requested[chunk].value_parent_indices().to_numpy(),
                )
                tile, text_idx = np.stack([tile, text_idx])[
                    :, tile * TILE_WORDS < words.counts[text_idx]
                ]
                first = words.firsts[text_idx] + tile * TILE_WORDS
                text_end = words.firsts[text_idx + 1]
                next_word = np.minimum(first + TILE_WORDS, text_end - 1)
                start, end = words.spans(first, next_word)
                end = np.where(
                    first + TILE_WORDS < text_end,
                    words.spans(next_word, next_word)[0],
                    end,
                )
                pieces = pa.array(
                    [strings[i][a:b] for i, a, b in zip(text_idx, start, end)],
                    pa.string(),
                )
                yield build_struct_lists(
                    text_idx, len(strings), tile=tile, offset=start, piece=pieces
                ).cast(tile_type)

    requested = requests.groupBy("holder").agg(collect_set("tile").alias("tiles"))
    return texts.join(requested.hint("shuffle_hash"), "holder").select(
        "holder", inline(extract_tiles("text", "tiles"))
    )


class _Excerpt:
    """The ``words`` in selected tiles of a text. Non-adjacent tiles are separated by sentinels that never match."""

    def __init__(self, tiles: pa.ListScalar):
        self.words: list = []
        self._tiles, self._firsts = tiles.values, {}
        for tile, piece in zip(
            self._tiles.field("tile").to_pylist(),
            self._tiles.field("piece").to_pylist(),
        ):
            if self.words and tile - 1 not in self._firsts:
                self.words += [object()] * (chaining.MAX_SKIP + 1)
            self._firsts[tile] = len(self.words)
            self.words += piece.encode().lower().split()
        self._starts = list(self._firsts.values())

    def index(self, position: int) -> int:
        """Convert a word position in the full text to an index into ``words``."""
        return self._firsts[position // TILE_WORDS] + position % TILE_WORDS

    def locate(self, index: int) -> tuple[int, int, int]:
        """Return the word position, start offset and end offset of ``words[index]`` in the full text."""
        tile_idx = bisect.bisect_right(self._starts, index) - 1
        (tile, offset, piece), pos_in_tile = (
            self._tiles[tile_idx].as_py().values(),
            index - self._starts[tile_idx],
        )
        word = next(itertools.islice(_WORD_PATTERN.finditer(piece), pos_in_tile, None))
        return (
            tile * TILE_WORDS + pos_in_tile,
            offset + word.start(),
            offset + word.end(),
        )


def _iter_passages(
    target_pos: list[int],
    source_pos: list[int],
    target: _Excerpt,
    source: _Excerpt,
    min_words: int,
    min_identity: float,
) -> Iterator[tuple]:
    """Yield the passages along a pair's seed chains, best chain first, skipping those already fully covered."""
    covered = bytearray(len(target.words))
    for chain in chaining.build_chains(
        list(zip(map(target.index, target_pos), map(source.index, source_pos))),
        MAX_GAP_WORDS,
    ):
        if (
            0
            not in covered[
                max(chain[0][0] - MARGIN_WORDS, 0) : chain[-1][0]
                + SEED_WORDS
                + MARGIN_WORDS
            ]
        ):
            continue
        for match in chaining.align(
            target.words, source.words, chain, min_words, min_identity
        ):
            if 0 in covered[match.start : match.end]:
                n_words = match.end - match.start
                covered[match.start : match.end] = b"\1" * n_words
                first_word, start, _ = target.locate(match.start)
                source_span = (
                    source.locate(match.other_start)[1],
                    source.locate(match.other_end - 1)[2],
                )
                yield start, target.locate(match.end - 1)[
                    2
                ], first_word, n_words, *source_span, match.identity
