"""Test that shards are balanced, co-locate identical texts and have contiguous row numbers."""

import random
import zlib
from collections import defaultdict

from pyspark.sql.functions import col

from chartlake.llm.queries import balanced_shards
from chartlake.llm.sharding import assign_shards, difference, stored_size, write_shards
from tests.llm.support import make_corpus_df, data_folder, read_table_rows
from tests.support import collect_rows


def reference_karmarkar_karp(weights, num_parts):
    partitions = [[weight] + [0] * (num_parts - 1) for weight in weights]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: sums[0] - sums[-1])
        first, second = partitions.pop(), partitions.pop()
        partitions.append(sorted(map(sum, zip(first, reversed(second))), reverse=True))
    return partitions[0]


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_differencing_matches_reference_karmarkar_karp():
    rng = random.Random(1)
    for count, num_parts in ((5, 2), (3, 7), (40, 1), (60, 3), (200, 16)):
        weights = dict(enumerate(rng.sample(range(1, 10**12), count)))
        partitions = difference(weights, num_parts)
        assert sorted(key for keys in partitions for key in keys) == list(weights)
        sums = [sum(weights[key] for key in keys) for keys in partitions]
        assert sums == list(
            filter(None, reference_karmarkar_karp(weights.values(), num_parts))
        )


def test_manifest_is_complete_and_balanced(spark):
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_table_rows("documents")
    }
    rows = collect_rows(balanced_shards(spark, data_folder()))
    manifest = {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows}
    assert manifest == {
        key: (len(text) + 16, zlib.crc32(text)) for key, text in texts.items()
    }
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts.values())
    )
    sizes = [
        sum(row["size"] for row in shard_rows)
        for shard_rows in group_by_shard(rows).values()
    ]
    assert len(sizes) == 40 and max(sizes) < 1.002 * min(sizes)


def test_isolates_hot_key_and_preserves_edge_case_rows(spark):
    edge_cases = [
        (None, "no id"),
        (1, None),
        (2, None),
        (3, ""),
        (4, "twice"),
        (4, "twice"),
    ]
    rows = (
        [(n, "hot" * 99) for n in range(100, 300)]
        + [(n, "é" * n) for n in range(5, 99)]
        + edge_cases
    )
    documents = make_corpus_df(spark, rows)
    result = collect_rows(
        assign_shards(documents, 4, stored_size("text"), col("text"), lane_rows=9)
    )

    assert sorted((str(r["doc_id"]), str(r["text"])) for r in result) == sorted(
        (str(doc_id), str(text)) for doc_id, text in rows
    )
    assert (
        {row["size"] for row in result} == {row["a.b"] for row in result} == {"extra"}
    )
    shards = group_by_shard(result)
    assert len(shards.pop(0)) == 200
    sizes = [
        sum(len((r["text"] or "").encode()) + 16 for r in shard)
        for shard in shards.values()
    ]
    assert len(sizes) == 3 and max(sizes) < 1.01 * min(sizes)


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(
        make_corpus_df(spark, []), 3, stored_size("text"), col("text")
    ).isEmpty()


def test_write_shards_preserves_full_text(spark, tmp_path):
    rows = [(1, "a" * 3_000_000), (2, "b")]
    write_shards(make_corpus_df(spark, rows), str(tmp_path / "out"), 5)
    assert sorted(path.name for path in tmp_path.glob("out/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(written_df.select("doc_id", "text").collect()) == rows
