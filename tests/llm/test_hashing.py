from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termgrid.llm import hash_arrays, hash_counts, steps, task_files, text_arrays
from termgrid.sources import files
from tests.llm.samples import documents, generate_text, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉé\x00\xa0 \t\n\x0b\r", max_size=60), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = text_arrays.split_words(pa.array(texts, pa.string()))
    expected = [split_words(text) for text in texts]
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    pairs = set(zip(words.hashes.tolist(), sum(expected, [])))
    assert len(pairs) == len(set(words.hashes)) == len(set(sum(expected, [])))


def test_long_word_hash_depends_on_block_order():
    blocks = ["aaaaaaaa", "bbbbbbbb", "cccccccc"]
    words = [
        first + second + third
        for first in blocks
        for second in blocks
        for third in blocks
    ]
    assert len(set(text_arrays.split_words(pa.array(words)).hashes)) == len(words)


def test_chunks_are_bounded_without_splitting_long_texts():
    texts = ["x" * 3_000_000, *["y" * 900_000] * 3, *[None] * 5000]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in text_arrays.split_batches([pa.record_batch({"text": texts})])
    ]
    assert sum(chunks, []) == texts
    assert [len(chunk) for chunk in chunks[:2]] == [1, 2] and max(
        map(len, chunks)
    ) <= text_arrays.CHUNK_ROWS


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_sum_by_hash_is_exact_for_single_and_multi_stage_aggregation(spark, fan_out):
    texts = [f"{generate_text(seed, 200)} {'hot ' * 100}" for seed in range(40)]

    def emit_word_counts(chunk):
        hashes = text_arrays.split_words(chunk["text"]).hashes
        return hash_counts.KeyedValues(hashes, np.ones((len(hashes), 1), np.int64))

    def to_arrow_table(_shard, sums):
        return pa.table({"key": sums.keys.view(np.int64), "n": sums.values[:, 0]})

    sums_df = hash_counts.sum_by_hash(
        documents(spark, texts),
        emit_word_counts,
        to_arrow_table,
        "key long, n long",
        20,
        np.int64,
        fan_out,
    )
    expected = Counter(
        text_arrays.split_words(pa.array(texts)).hashes.view(np.int64).tolist()
    )
    assert sorted(map(tuple, sums_df.collect())) == sorted(expected.items())


@pytest.mark.parametrize("size", [1, 2, 50, 20_000])
@pytest.mark.parametrize("tail_type", [np.uint32, np.uint64])
def test_mapped_table_lookup_finds_only_stored_keys(tmp_path, size, tail_type):
    rng = np.random.default_rng(size)
    keys = np.unique(
        np.append(
            rng.integers(0, 2**64, size, np.uint64), np.array([0, 2**64 - 1], np.uint64)
        )
    )
    values = rng.integers(1, 30, (len(keys), 2)).astype(float)
    shard_ids = hash_counts.assign_shards(keys, 7)
    for shard_id in set(shard_ids.tolist()):
        sums = hash_counts.KeyedValues(
            keys[shard_ids == shard_id], values[shard_ids == shard_id]
        )
        hash_arrays.write_shard(tmp_path.as_uri(), shard_id, sums, tail_type)
    bit_flipped_keys = keys ^ (1 if tail_type is np.uint64 else 1 << 32)
    lookup_keys = np.concatenate(
        [keys[::-1], bit_flipped_keys, rng.integers(0, 2**64, 100_000, np.uint64)]
    )
    actual = hash_arrays.MappedTable(str(tmp_path), 7, shard_ids.tolist(), 2).lookup(
        lookup_keys, np.ones(len(lookup_keys), bool)
    )
    assert (actual[: len(keys)] == values[::-1]).all() and not actual[len(keys) :].any()


def test_rejects_shard_with_out_of_bounds_index(tmp_path):
    keys = np.arange(1, 1001, dtype=np.uint64) << 50
    hash_arrays.write_shard(
        tmp_path.as_uri(), 0, hash_counts.KeyedValues(keys, np.ones((1000, 1)))
    )
    (path,) = tmp_path.iterdir()
    # Corrupt the file so that its bucket offsets point far past the last key.
    offsets = (
        pa.ipc.open_file(path.read_bytes())
        .get_batch(0)["bucket_starts"]
        .values.to_numpy()
    )
    path.write_bytes(
        path.read_bytes().replace(offsets.tobytes(), (offsets * 1_000_000).tobytes())
    )
    with pytest.raises(ValueError, match="damaged"):
        hash_arrays.MappedTable(str(tmp_path), 1, [0], 1).lookup(keys)


def test_oversized_directory_is_not_copied_to_executors(spark, monkeypatch):
    monkeypatch.setattr(
        files, "total_bytes", lambda *_: task_files.MAX_SHIPPED_BYTES + 1
    )
    with pytest.raises(ValueError, match="shared mount"):
        task_files.share(spark, "hdfs:///models/large")


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_semi_and_anti_joins_with_and_without_broadcast(spark, max_broadcast):
    df = spark.sql(
        "VALUES (1, 'a'), (1, 'a'), (2, 'b'), (NULL, 'c') AS rows(doc_id, text)"
    )
    ids_df = df.filter("text != 'b'")
    assert sorted(
        row.text for row in steps.semi_join_ids(df, ids_df, max_broadcast).collect()
    ) == ["a", "a", "c"]
    assert steps.anti_join_ids(df, ids_df, max_broadcast).collect() == [(2, "b")]
