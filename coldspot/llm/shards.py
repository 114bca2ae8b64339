"""Write a corpus as sharded token sequences in final training order, and read them back from any position."""

import json
import math
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    greatest,
    least,
    struct,
    substring,
)

from coldspot.llm.batches import unflatten_bytes, flatten_bytes, split_batches_by_size
from coldspot.llm.bpe import ENCODE_BATCH_BYTES, ID_TYPE, Codec
from coldspot.llm.corpus import row_key, text_or_empty
from coldspot.llm.feistel import Permutation
from coldspot.llm.stages import shuffle_cleanup, store
from coldspot.llm.vocabulary import Vocabulary
from coldspot.operators.sets import union_by_name
from coldspot.runtime import register_pickle_by_value, shuffle_partitions
from coldspot.sources.location import Location

register_pickle_by_value(__name__)

MANIFEST = "manifest.json"
_INDEX_SCHEMA = "slot long, sequence long, shard long, byte_offset long, n_tokens long, crc32 long, doc_ids array<long>"


@dataclass(frozen=True)
class ShardLayout:
    """Manifest of a shard directory, with everything a reader needs to compute a slot's shard and byte offset."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    token_bytes: int
    end_of_text: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    @property
    def slots(self) -> Permutation:
        """Permutation from a sequence's index in the corpus to its slot (position) in the training order."""
        return Permutation(self.n_sequences, self.key)


def write_training_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    *,
    key: str = "epoch 0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    order_by: Sequence[str] = ("doc_id",),
    passes: int = 2,
) -> DataFrame:
    """Write the shards, index and finally the manifest to a new ``folder``. Return the index, one row per slot.

    Documents are tokenised in ``order_by`` order, each followed by an end-of-text token (id ``vocabulary.size``),
    and packed into fixed-length sequences. A permutation seeded by ``key`` assigns each sequence a slot, and each
    task writes a range of slots as files of fixed-size records. The output is byte-identical regardless of
    partitioning or retries. Slots are shuffled in ``passes`` separate ranges, so shuffle files hold only one
    range's tokens at a time.

    A null or empty text produces only an end-of-text token, a long text spans multiple sequences, and the last
    sequence is padded with end-of-text tokens. Duplicate rows are all written, null ids sort first, and ties are
    broken by id and text hash. Other columns are ignored. Empty input produces a manifest with no shards.
    """
    if min(sequence_length, sequences_per_shard, passes) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and passes must be positive"
        )
    spark = docs.sparkSession
    target = Location(docs.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists; shards need a new folder")
    token_bytes = 2 if vocabulary.size < 1 << 16 else 4
    staging_dir = Location(spark, f"{folder}/tokens-{uuid.uuid4().hex}")
    tokens_df, n_tokens = _build_token_stream(
        docs, vocabulary, order_by, token_bytes, staging_dir.qualified()
    )
    layout = ShardLayout(
        n_tokens,
        sequence_length,
        sequences_per_shard,
        token_bytes,
        vocabulary.size,
        key,
    )

    segments_df = _split_at_sequence_boundaries(tokens_df, layout)
    shards_per_pass = max(math.ceil(layout.n_shards / passes), 1)
    n_tasks = min(shards_per_pass, shuffle_partitions(spark))
    index_dfs = []
    for start in range(0, max(layout.n_shards, 1), shards_per_pass):
        pass_df = segments_df.filter(
            col("shard").between(start, start + shards_per_pass - 1)
        )
        partitioned_df = pass_df.repartitionById(
            n_tasks, expr(f"int((shard - {start}) * {n_tasks} div {shards_per_pass})")
        )
        sorted_df = partitioned_df.sortWithinPartitions("slot", "start")
        index_dfs.append(
            store(
                sorted_df.mapInArrow(
                    partial(_write_shards, target.uri(), layout), _INDEX_SCHEMA
                )
            )
        )
    union_by_name(index_dfs).write.parquet(f"{folder}/index.parquet")
    staging_dir.remove()

    fs, root = FileSystem.from_uri(target.uri())
    with fs.open_output_stream(f"{root}/{MANIFEST}") as manifest:
        manifest.write(json.dumps(asdict(layout), indent=1).encode())
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index.parquet")


def read_layout(folder: str) -> ShardLayout:
    fs, root = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{root}/{MANIFEST}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_sequences(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from ``start_slot``. Resuming takes one seek and does not require Spark."""
    layout = read_layout(folder)
    fs, root = FileSystem.from_uri(folder)
    first_shard, slot_offset = divmod(
        min(start_slot, layout.n_sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.n_shards):
        with fs.open_input_file(f"{root}/{shard_name(shard)}") as file:
            file.seek(slot_offset * layout.stride if shard == first_shard else 0)
            while record := file.read(layout.stride):
                yield np.frombuffer(record, f"<u{layout.token_bytes}")


def shard_name(shard: int) -> str:
    return f"shard-{shard:08}.bin"


def _build_token_stream(
    docs: DataFrame,
    vocabulary: Vocabulary,
    order_by: Sequence[str],
    token_bytes: int,
    staging_dir: str,
) -> tuple[DataFrame, int]:
    """Return each document's ``tokens`` with global ``start`` and ``end`` offsets, and the total token count.

    Offsets are first computed within each partition, so only one value per partition is collected and broadcast.
    """
    spark = docs.sparkSession
    sort_key = struct(*(col(name).alias(f"by_{i}") for i, name in enumerate(order_by)))
    texts_df = docs.select(
        sort_key.alias("order"), row_key().alias("key"), text_or_empty().alias("text")
    )
    sorted_df = (
        texts_df.repartitionByRange("order", "key")
        .sortWithinPartitions("order", "key")
        .select("key.doc_id", "text")
    )
    schema = "doc_id long, part int, start long, end long, tokens binary"
    with shuffle_cleanup(spark):
        encoded_df = sorted_df.mapInArrow(
            partial(_encode_partition, vocabulary, token_bytes), schema
        )
        encoded_df.write.parquet(staging_dir, compression="zstd")
    tokens_df = spark.read.schema(schema).parquet(staging_dir)

    token_counts = dict(sorted(tokens_df.groupBy("part").agg(F.max("end")).collect()))
    *starts, n_tokens = accumulate(token_counts.values(), initial=0)
    offsets = pa.table(
        {
            "part": pa.array(list(token_counts), pa.int32()),
            "shift": pa.array(starts, pa.int64()),
        }
    )
    joined_df = tokens_df.join(broadcast(spark.createDataFrame(offsets)), "part")
    return (
        joined_df.selectExpr(
            "doc_id", "start + shift as start", "end + shift as end", "tokens"
        ),
        n_tokens,
    )


def _encode_partition(
    vocabulary: Vocabulary, token_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = Codec(vocabulary)
    partition_id = TaskContext.get().partitionId()
    batch_offset = 0
    for batch in split_batches_by_size(batches, "text", ENCODE_BATCH_BYTES):
        packed_ids, offsets = flatten_bytes(codec.encode(batch["text"]))
        offsets //= ID_TYPE.itemsize
        token_ids = np.insert(
            packed_ids.view(ID_TYPE), offsets[1:], vocabulary.size
        ).astype(f"<u{token_bytes}")
        offsets += np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(batch), partition_id, np.int32),
                "start": batch_offset + offsets[:-1],
                "end": batch_offset + offsets[1:],
                "tokens": unflatten_bytes(
                    token_ids.view(np.uint8), offsets * token_bytes
                ).cast(pa.binary()),
            }
        )
        batch_offset += len(token_ids)


def _split_at_sequence_boundaries(df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries, and add the sequence's ``slot`` and ``shard`` to each segment."""
    seq_len = layout.sequence_length
    token_bytes = layout.token_bytes

    @arrow_udf("long")
    def get_slot(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(layout.slots.forward(sequence_ids.to_numpy()))

    exploded_df = df.withColumn(
        "sequence",
        expr(f"explode(sequence(start div {seq_len}, (end - 1) div {seq_len}))"),
    )
    start = greatest("start", col("sequence") * seq_len)
    end = least("end", (col("sequence") + 1) * seq_len)
    token_offset = (start - col("start")).cast("int")
    token_count = (end - start).cast("int")
    tokens = substring(
        "tokens", token_offset * token_bytes + 1, token_count * token_bytes
    )
    segments_df = exploded_df.select(
        "doc_id", "sequence", start.alias("start"), tokens.alias("tokens")
    )
    # Mark the UDF as nondeterministic so that a filter on the slot does not evaluate it twice.
    with_slot_df = segments_df.withColumn(
        "slot", get_slot.asNondeterministic()("sequence")
    )
    return with_slot_df.withColumn(
        "shard", expr(f"slot div {layout.sequences_per_shard}")
    )


def _write_shards(
    uri: str, layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each shard to a temp file, rename it once complete, and yield its index rows. Retries are idempotent."""
    fs, root = FileSystem.from_uri(uri)
    eot_bytes = layout.end_of_text.to_bytes(layout.token_bytes, "little")
    all_segments = (
        segment
        for batch in split_batches_by_size(batches, "tokens")
        for segment in batch.to_pylist()
    )
    for shard, shard_segments in groupby(all_segments, itemgetter("shard")):
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        index_rows = []
        doc_ids = []
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for (slot, sequence), segments in groupby(
                shard_segments, itemgetter("slot", "sequence")
            ):
                sequence_doc_ids, token_chunks = zip(
                    *map(itemgetter("doc_id", "tokens"), segments)
                )
                n_tokens = sum(map(len, token_chunks)) // layout.token_bytes
                record = b"".join(token_chunks) + eot_bytes * (
                    layout.sequence_length - n_tokens
                )
                position = dict(
                    slot=slot, sequence=sequence, shard=shard, byte_offset=file.tell()
                )
                index_rows.append(
                    position | dict(n_tokens=n_tokens, crc32=zlib.crc32(record))
                )
                doc_ids.append(sequence_doc_ids)
                file.write(record)
        fs.move(temp_path, f"{root}/{shard_name(shard)}")
        yield pa.RecordBatch.from_pylist(index_rows).append_column(
            "doc_ids", pa.array(doc_ids, pa.list_(pa.int64()))
        )
