import zlib

import numpy as np
import pytest

from coldspot.llm.feistel import Permutation
from coldspot.llm.shards import read_layout, read_sequences, write_training_shards
from coldspot.runtime import session_settings
from tests.llm.corpora import documents, random_text
from tests.support import collect_rows

ROWS = [
    (None, "no id"),
    (0, None),
    (1, ""),
    (2, "twice"),
    (2, "twice"),
    (3, random_text(3, 3000)),
]
ROWS += [(doc_id, random_text(doc_id, doc_id % 30)) for doc_id in range(10, 90)]
SMALL_SHARD_OPTIONS = dict(sequence_length=64, sequences_per_shard=50)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, "key")
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.inverse(permutation.forward(indices))) == list(indices)


def test_permutations_are_uncorrelated_across_keys_and_support_large_sizes():
    indices = np.arange(5000)
    orders = [Permutation(5000, key).forward(indices) for key in "ab"]
    assert (
        np.abs(np.corrcoef([indices, *orders, np.roll(orders[0], 1)]) - np.eye(4)).max()
        < 0.05
    )
    large_permutation = Permutation(3 * 10**17, "a")
    assert list(large_permutation.inverse(large_permutation.forward(indices))) == list(
        indices
    )
    with pytest.raises(ValueError, match="permuted"):
        Permutation(5, "a").forward(np.array([5]))


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("shards") / "epoch one"
    return (
        output_dir,
        write_training_shards(
            documents(spark, ROWS[::-1]),
            vocabulary,
            str(output_dir),
            **SMALL_SHARD_OPTIONS
        ).toPandas(),
    )


def test_unshuffling_restores_document_order(written, encoding):
    output_dir, index = written
    layout = read_layout(str(output_dir))
    sequences = np.array(list(read_sequences(str(output_dir))))
    stream = [
        (token, doc_id)
        for doc_id, text in ROWS
        for token in [*encoding.encode_ordinary(text or ""), 50256]
    ]
    tokens = sequences[layout.slots.forward(np.arange(len(sequences)))].ravel().tolist()
    assert tokens == [token for token, _ in stream] + [50256] * (-len(stream) % 64)

    index = index.sort_values("slot")
    assert (
        list(index.slot)
        == list(index.shard * 50 + index.byte_offset // 128)
        == list(range(layout.n_sequences))
    )
    assert list(index.crc32) == [
        zlib.crc32(sequence) for sequence in sequences
    ] and index.n_tokens.sum() == len(stream)
    for sequence_id, doc_ids in zip(index.sequence, index.doc_ids):
        assert sequence_id == 0 or set(doc_ids) == {
            doc_id for _, doc_id in stream[sequence_id * 64 : sequence_id * 64 + 64]
        }
    assert {file.suffix for file in output_dir.iterdir()} == {
        ".bin",
        ".json",
        ".parquet",
    }


@pytest.mark.parametrize("slot", [1, 49, 50, 123, 10**6])
def test_reading_resumes_at_any_slot(written, slot):
    all_sequences, resumed_sequences = (
        [sequence.tolist() for sequence in read_sequences(str(written[0]), start)]
        for start in (0, slot)
    )
    assert resumed_sequences == all_sequences[slot:]


@pytest.mark.usefixtures("failing_first_attempts")
def test_shards_are_deterministic_across_partitioning_passes_and_retries(
    spark, vocabulary, written, tmp_path
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_training_shards(
            documents(spark, ROWS).repartition(3),
            vocabulary,
            str(tmp_path / "new"),
            passes=1,
            **SMALL_SHARD_OPTIONS
        )
    expected, actual = (
        {file.name: file.read_bytes() for file in output_dir.glob("*.bin")}
        for output_dir in (written[0], tmp_path / "new")
    )
    assert expected == actual


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(
    spark, vocabulary, tmp_path
):
    output_dir = str(tmp_path / "new")
    assert (
        collect_rows(
            write_training_shards(documents(spark, []), vocabulary, output_dir)
        )
        == list(read_sequences(output_dir))
        == []
    )
    with pytest.raises(FileExistsError):
        write_training_shards(documents(spark, ROWS), vocabulary, output_dir)
