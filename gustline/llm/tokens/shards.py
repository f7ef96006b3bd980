"""Read and write a tokenized corpus as Simple-8b shards, sorted by document id.

An output folder contains one shard per task and ``manifest.parquet``, which is written last. The
manifest lists each ``shard`` with its ``documents`` and ``tokens`` counts and ``start``, its token
offset in the corpus. A shard consists of little-endian 64-bit words:

    frame ... frame | index | number of frames | "GUSTS8B1"

A frame stores complete documents as four encoded arrays: the ``doc_id`` null mask, the ``doc_id``
deltas, the token counts, and the token ids. The index has one row per frame: its byte offset, its
array sizes in words, its CRC-32, and its token range within the shard.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.corpus import doc_id, valid_utf8_text
from gustline.llm.tokens.simple8b import WORD_DTYPE, decode, encode
from gustline.llm.tokens.vocabulary import ID_BYTES, Encoder, ids_to_bytes
from gustline.llm.workers import (
    WorkerLocal,
    create_file_atomically,
    create_output_folder,
    open_file,
    split_batches,
    task_file_name,
)
from gustline.session import register_pickle_by_value
from gustline.sources.files import to_qualified_uri

register_pickle_by_value(__name__)

_MAGIC = b"GUSTS8B1"
_MANIFEST = "manifest.parquet"
_INDEX_ROW_DTYPE = np.dtype(
    [
        ("offset", "<i8"),
        ("sizes", "<i8", 4),
        ("crc32", "<i8"),
        ("start", "<i8"),
        ("stop", "<i8"),
    ]
)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize a corpus, write the shards to a new folder and return the manifest.

    Each row is one document, encoded as its token ids followed by ``end_id``. Null or empty text
    produces only ``end_id``. Rows are sorted by ``doc_id``, nulls first, with ties broken by text
    hash. An empty corpus produces an empty manifest. Columns other than ``doc_id`` and ``text`` are
    ignored.

    The only corpus shuffle runs before tokenization, since text is smaller than its token ids. Each
    task buffers one frame at a time: about 2 MB of text, or a single longer document.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file.
        shards: Target number of files. Defaults to Spark's shuffle settings.
    """
    spark = docs.sparkSession
    encoder = Encoder.on_workers(spark, tokenizer_path)
    write = partial(
        _write_shard, create_output_folder(spark, folder), encoder, ids_to_bytes(end_id)
    )
    # Salt with the input partition id so that even heavily duplicated rows can span shards.
    keyed_docs = docs.select(doc_id(), valid_utf8_text()).withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = ["doc_id", "text_hash", "origin"]
    partitioned_docs = keyed_docs.repartitionByRange(
        *([shards] if shards else []), *sort_keys
    )
    shard_stats = partitioned_docs.sortWithinPartitions(*sort_keys).mapInArrow(
        write, "shard string, documents bigint, tokens bigint"
    )
    start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shard_stats.withColumn("start", start).write.parquet(f"{folder}/{_MANIFEST}")
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (corpus token offset), ``n_tokens`` and ``ids``.

    Token ids are little-endian unsigned 32-bit integers. A corrupt shard fails the read.
    """
    manifest = spark.read.parquet(f"{folder}/{_MANIFEST}")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(_read_shards, to_qualified_uri(spark, folder).rstrip("/")),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def read_id_range(shard_uri: str, start: int, stop: int) -> np.ndarray:
    """Read token ids ``[start:stop]`` from one shard without Spark, for use in data loaders."""
    chunks = [np.empty(0, WORD_DTYPE)]
    with open_file(shard_uri) as file:
        index = _read_index(file)
        for frame in index[(index["stop"] > start) & (index["start"] < stop)]:
            *_, ids = _read_frame(file, frame)
            chunks.append(
                decode(ids, max(start - frame["start"], 0), stop - frame["start"])
            )
    return np.concatenate(chunks).astype(np.uint32)


def _write_shard(
    folder: str,
    encoder: WorkerLocal[Encoder],
    ending: bytes,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = split_batches(batches)
    if (first_batch := next(batches, None)) is None:
        return
    file_name = task_file_name(".s8b")
    tokenize = encoder.get().encode
    index, num_docs, num_tokens = [], 0, 0
    with create_file_atomically(f"{folder}/{file_name}") as file:
        for batch in chain([first_batch], batches):
            encoded = [document + ending for document in tokenize(batch["text"])]
            ids = np.frombuffer(b"".join(encoded), "<u4")
            lengths = np.array([len(document) // ID_BYTES for document in encoded])
            null_mask = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            deltas = np.diff(batch["doc_id"].fill_null(0).to_numpy(), prepend=0)

            arrays = [encode(values) for values in (null_mask, deltas, lengths, ids)]
            frame, sizes = np.concatenate(arrays).tobytes(), [
                len(array) for array in arrays
            ]
            index.append(
                (
                    file.tell(),
                    sizes,
                    zlib.crc32(frame),
                    num_tokens,
                    num_tokens + len(ids),
                )
            )
            file.write(frame)
            num_docs += batch.num_rows
            num_tokens += len(ids)
        file.write(np.array(index, _INDEX_ROW_DTYPE).tobytes())
        file.write(len(index).to_bytes(WORD_DTYPE.itemsize, "little") + _MAGIC)
    yield pa.record_batch(
        {"shard": [file_name], "documents": [num_docs], "tokens": [num_tokens]}
    )


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{shard['shard']}") as file:
            for frame in _read_index(file):
                null_mask, deltas, lengths, ids = map(decode, _read_frame(file, frame))
                lengths = lengths.astype(np.int64)
                starts = np.cumsum(lengths) - lengths
                documents = np.split(ids.astype("<u4"), starts[1:])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            np.cumsum(deltas).view(np.int64), mask=null_mask != 0
                        ),
                        "start": shard["start"] + frame["start"] + starts,
                        "n_tokens": lengths,
                        "ids": [document.tobytes() for document in documents],
                    }
                )


def _read_index(file: pa.NativeFile) -> np.ndarray:
    footer_offset = file.size() - 2 * WORD_DTYPE.itemsize
    footer = file.read_at(2 * WORD_DTYPE.itemsize, max(footer_offset, 0))
    if footer[WORD_DTYPE.itemsize :] != _MAGIC:
        raise ValueError("Not a whole token shard")
    index_size = (
        int.from_bytes(footer[: WORD_DTYPE.itemsize], "little")
        * _INDEX_ROW_DTYPE.itemsize
    )
    return np.frombuffer(
        file.read_at(index_size, footer_offset - index_size), _INDEX_ROW_DTYPE
    )


def _read_frame(file: pa.NativeFile, frame: np.void) -> list[np.ndarray]:
    end_offsets = np.cumsum(frame["sizes"])
    payload = file.read_at(
        int(end_offsets[-1]) * WORD_DTYPE.itemsize, int(frame["offset"])
    )
    if zlib.crc32(payload) != frame["crc32"]:
        raise ValueError(f"The token frame at byte {frame['offset']} is damaged")
    return np.split(np.frombuffer(payload, WORD_DTYPE), end_offsets[:-1])
