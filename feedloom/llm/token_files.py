"""Store a corpus as a single stream of token ids in compact, random-access binary files.

A token set is a folder containing:

* ``shards/*.bin``: concatenated chunks. A chunk is a fixed-size block of ids, transposed into bit or byte
  planes that are each compressed with zstandard (:mod:`feedloom.llm.planes`). A shard's last block may be shorter.
* ``chunks``: the Parquet index with each chunk's ``start`` in the stream, ``n_tokens``, ``file``, byte ``offset``,
  ``plane_bits`` and ``plane_bytes``, the length of each plane's frame.
* ``documents``: the Parquet index with each document's ``doc_id``, ``start`` and ``n_tokens``.

Each task attempt writes a uniquely named file, and only attempts that Spark commits are indexed.
A lost executor may therefore leave an orphaned file, but that file is never read.
"""

import itertools
import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    inline,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.llm import planes, tokenizing
from feedloom.llm.batches import lengths_to_offsets, buffers_to_strings, sanitized_text
from feedloom.sources import files
from feedloom.workspace import materialize

BLOCK_TOKENS = 1 << 16
# Documents that start in the same range of this many tokens are decoded together.
READ_TOKENS = 1 << 20


def write(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
    plane_bits: int = planes.BYTE,
) -> None:
    """Tokenize each full text with a ``tokenizers`` JSON file, append ``end_id``, and write the ids in doc_id order.

    A null or empty text produces only ``end_id``. Null doc_ids sort last, and rows with the same doc_id are ordered
    deterministically by text hash. Empty input produces empty indexes. Other columns are ignored. ``folder`` must
    not exist yet, and its file system must be accessible to both Spark and ``pyarrow.fs`` on every executor.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists; a token set needs a new folder")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    shards_uri = files.qualify_path(spark, f"{folder}/shards")
    document_fields = f"doc_id:{docs.select('doc_id').schema[0].dataType.simpleString()},start:bigint,n_tokens:bigint"
    schema = StructType.fromDDL(
        "shard int, start bigint, n_tokens int, file string, offset bigint, plane_bytes array<int>, "
        f"documents array<struct<{document_fields}>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _iter_token_blocks(
            tokenizing.encode_batches(batches, tokenizer_json), end_id, block_tokens
        )
        if (first_block := next(blocks, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        offset = 0
        file_name = f"{shard_id:06d}-{uuid.uuid4().hex}.bin"
        filesystem, path = pyarrow.fs.FileSystem.from_uri(shards_uri)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/{file_name}") as out:
            for block_idx, (ids, documents) in enumerate(
                itertools.chain([first_block], blocks)
            ):
                frames = planes.compress_planes(ids, plane_bits)
                row = (
                    shard_id,
                    block_idx * block_tokens,
                    len(ids),
                    file_name,
                    offset,
                    list(map(len, frames)),
                    documents,
                )
                offset += out.write(b"".join(frames))
                yield pa.record_batch([[value] for value in row], schema=arrow_schema)

    # Salt with the partition id so duplicates of a row can be spread across shards.
    sort_keys = asc_nulls_last("doc_id"), col("variant")
    texts = docs.select(
        "doc_id", sanitized_text().alias("text"), spark_partition_id().alias("salt")
    )
    partitioned = texts.withColumn("variant", xxhash64("text")).repartitionByRange(
        *sort_keys, "salt"
    )
    sorted_texts = partitioned.sortWithinPartitions(*sort_keys).select("doc_id", "text")
    written_chunks = materialize(sorted_texts.mapInArrow(write_shard, schema), "chunks")

    shard_tokens = F.sum("n_tokens")
    shard_offsets = written_chunks.groupBy("shard").agg(
        (F.sum(shard_tokens).over(Window.orderBy("shard")) - shard_tokens).alias(
            "before"
        )
    )
    with_offsets = written_chunks.join(shard_offsets, "shard")
    global_start = (col("before") + col("start")).alias("start")
    chunks = with_offsets.select(
        global_start,
        "n_tokens",
        "file",
        "offset",
        lit(plane_bits).alias("plane_bits"),
        "plane_bytes",
    )
    chunks.write.parquet(f"{folder}/chunks")
    documents = with_offsets.select("before", inline("documents")).select(
        "doc_id", global_start, "n_tokens"
    )
    documents.write.parquet(f"{folder}/documents")


def read(spark: SparkSession, folder: str, read_tokens: int = READ_TOKENS) -> DataFrame:
    """Read each document's doc_id, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32)."""
    shards_uri = files.qualify_path(spark, f"{folder}/shards")
    documents = spark.read.parquet(f"{folder}/documents")
    chunks = spark.read.parquet(f"{folder}/chunks")
    end = col("start") + col("n_tokens")

    def explode_bins(range_start: Column, range_end: Column) -> Column:
        return explode(
            sequence(
                floor(range_start / read_tokens), floor((range_end - 1) / read_tokens)
            )
        ).alias("stretch")

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = pyarrow.fs.FileSystem.from_uri(shards_uri)
        for batch in batches:
            for group_docs, group_chunks in zip(
                batch["documents"], batch["chunks"].to_pylist()
            ):
                starts, counts, doc_ids = group_docs.values.flatten()
                ids = np.concatenate(
                    [read_chunk(filesystem, path, chunk) for chunk in group_chunks]
                )
                offsets = (
                    starts[0].as_py()
                    - group_chunks[0]["start"]
                    + lengths_to_offsets(counts.to_numpy())
                )
                columns = [
                    doc_ids,
                    starts,
                    counts,
                    buffers_to_strings(ids.view(np.uint8), 4 * offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    groups = documents.groupBy(floor(col("start") / read_tokens).alias("group"))
    group_ranges = groups.agg(F.min("start").alias("first"), F.max(end).alias("after"))
    chunks_by_group = (
        group_ranges.select("*", explode_bins(col("first"), col("after")))
        .join(chunks.select("*", explode_bins(col("start"), end)), "stretch")
        .where((col("start") < col("after")) & (end > col("first")))
        .groupBy("group")
        .agg(sort_array(collect_set(struct(*chunks.columns))).alias("chunks"))
    )
    docs_by_group = groups.agg(
        sort_array(collect_list(struct("start", "n_tokens", "doc_id"))).alias(
            "documents"
        )
    )
    # These rows are small but expensive to process, so AQE must not coalesce their partitions.
    tasks = docs_by_group.join(chunks_by_group, "group").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "chunks"
    )
    return tasks.mapInArrow(
        read_documents, documents.withColumn("ids", lit(b"")).schema
    )


def read_chunk(
    filesystem: pyarrow.fs.FileSystem, shards_path: str, chunk: dict
) -> np.ndarray:
    """Read the token ids for one chunk index row in a single ranged read. Data loaders can call this without Spark."""
    offsets = lengths_to_offsets(chunk["plane_bytes"]).tolist()
    with filesystem.open_input_file(f"{shards_path}/{chunk['file']}") as shard:
        compressed = shard.read_at(offsets[-1], chunk["offset"])
    frames = [compressed[start:end] for start, end in itertools.pairwise(offsets)]
    return planes.decompress_planes(frames, chunk["n_tokens"], chunk["plane_bits"])


def _iter_token_blocks(
    encoded: Iterator[tuple[pa.Array, pa.ListArray]], end_id: int, block_tokens: int
) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Yield a shard's token ids in blocks, along with document index entries.

    Each document's (doc_id, start within the shard, n_tokens) entry is emitted with exactly one block.
    """
    buffer = np.zeros(0, np.uint32)
    documents = []
    total_tokens = 0
    for doc_ids, ids in encoded:
        counts = ids.value_lengths().to_numpy()
        terminated_ids = np.insert(
            ids.flatten().to_numpy().view(np.uint32), np.cumsum(counts), end_id
        )
        documents += zip(
            doc_ids.to_pylist(),
            (total_tokens + lengths_to_offsets(counts + 1)).tolist(),
            (counts + 1).tolist(),
        )
        buffer = np.concatenate([buffer, terminated_ids])
        total_tokens = total_tokens + len(terminated_ids)
        while len(buffer) >= block_tokens:
            yield buffer[:block_tokens], documents
            buffer, documents = buffer[block_tokens:], []
    if len(buffer):
        yield buffer, documents
