"""Test splitting, merging and lookups for the range partitions of a store table."""

import json
import random

from pyspark.sql import functions as F

from tests.builders import collect_sorted, make_df, queued, write_input_tables
from vacancylake.operators.sieves import bloom_filter_rows, split_by_bloom_filter
from vacancylake.schemas import QUEUE, STORE_KEY, Table, hash_range_key
from vacancylake.sources import store as store_module
from vacancylake.sources.ranges import RangePartitioner
from vacancylake.sources.store import Store


def test_row_is_assigned_to_the_last_range_starting_at_or_below_its_key(spark):
    bounds = [-(2**63), -7, 0, 5, 2**62 + 1, 2**62 + 2]
    partitioner = RangePartitioner(
        QUEUE,
        [*(f"web_source=1/range={bound}" for bound in bounds), "web_source=2/range=3"],
    )
    ids = [-(2**63), -8, -7, -1, 0, 4, 5, 2**62, 2**62 + 1, 2**63 - 1]
    expected = [
        (1, key, str(max(bound for bound in bounds if bound <= key))) for key in ids
    ]
    expected += [(1, None, "first"), (2, 2, "first"), (2, 3, "3"), (9, 8, "first")]
    expected += [(None, 8, "first")]
    keys_df = make_df(
        spark, "web_source bigint, id bigint", [row[:2] for row in expected]
    )
    assert collect_sorted(partitioner.placed(keys_df)) == sorted(expected, key=repr)
    candidate_partitions = partitioner.holding(make_df(spark, "id bigint", [(4,)]))
    assert candidate_partitions == {"web_source=1/range=0", "web_source=2/range=3"}
    assert partitioner.last == {
        f"web_source=1/range={2**62 + 2}",
        "web_source=2/range=3",
    }


def test_lookups_on_an_adopted_table_stay_correct_after_appends_and_deletes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "WRITES_PER_RANGE", 2)
    rng, all_rows = random.Random(2), []

    def generate_rows(count):
        new_ids = range(len(all_rows), len(all_rows) + count)
        all_rows.extend(
            queued(n, rng.randbytes(30).hex(), web_source=1 + n % 2) for n in new_ids
        )
        return all_rows[-count:]

    input_dir = write_input_tables(tmp_path, unscanned_vacancies=generate_rows(150))
    store = Store.adopt(spark, str(tmp_path / "store"), input_dir, 9_000)
    live_ids = set(range(150))
    steps = [(300, ()), (2, range(0, 450, 9)), (2, ()), (2, ()), (200, range(300, 456))]
    for append_count, deleted_ids in steps:
        with store.change() as draft:
            if deleted_ids:
                draft.delete(
                    QUEUE,
                    make_df(spark, QUEUE, [all_rows[n] for n in deleted_ids])[
                        STORE_KEY
                    ],
                )
            live_ids -= set(deleted_ids)
            live_ids |= {row["id"] for row in generate_rows(append_count)}
            draft.append(QUEUE, make_df(spark, QUEUE, all_rows[-append_count:]))
        sampled_rows = rng.sample(all_rows, 4)
        for lookup_rows in (sampled_rows, all_rows):
            result_df = store.current().rows_for(
                QUEUE, make_df(spark, QUEUE, lookup_rows), STORE_KEY
            )
            ids = sorted(row.id for row in result_df.collect())
            assert ids == sorted(
                live_ids.intersection(row["id"] for row in lookup_rows)
            )
    partitions = [
        name for part in store.current().parts[QUEUE.name] for name in part.partitions
    ]
    assert len(set(partitions)) > 4 and max(map(partitions.count, partitions)) <= 2


def test_hot_key_is_not_split_across_ranges(spark, tmp_path):
    table = Table(
        "notes", {"topic": "string", "note": "string"}, ranges=hash_range_key("topic")
    )
    store = Store(spark, str(tmp_path), 5_000)
    with store.change() as draft:
        draft.append(
            table, spark.range(900).selectExpr("'hot' topic", "md5(string(id)) note")
        )
    assert store.current().ranges(table).folders == {"range=first"}
    assert store.read(table).count() == 900


def test_data_with_a_different_partition_layout_is_read_and_repartitioned(
    spark, tmp_path
):
    df = make_df(
        spark, QUEUE, [queued(1, "a"), queued(2, "b", web_source=2), queued(3, "c")]
    )
    df.write.partitionBy("web_source").parquet(str(tmp_path / "old"))
    part = {
        "path": str(tmp_path / "old"),
        "partitions": ["web_source=1", "web_source=2"],
    }
    (tmp_path / "versions").mkdir()
    (tmp_path / "versions/00000001.json").write_text(
        json.dumps({"parts": {QUEUE.name: [part]}})
    )
    store = Store(spark, str(tmp_path))
    with store.change() as draft:
        draft.delete(QUEUE, make_df(spark, "id bigint", [(3,)]))
    assert collect_sorted(store.read(QUEUE)) == collect_sorted(df.where("id < 3"))
    assert len(store.current().ranges(QUEUE).folders) == 2


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark):
    df = spark.range(50_000).withColumn("name", F.md5(F.col("id").cast("string")))
    keys_df = df.where("id % 50 = 0")
    for num_words, max_rows in ((1 << 22, 1_000), (256, 2_500), (1, 50_000)):
        filtered_df = bloom_filter_rows(df, keys_df, ["id", "name"], num_words)
        assert (
            filtered_df.where("id % 50 = 0").count()
            == 1_000
            <= filtered_df.count()
            <= max_rows
        )


def test_bloom_filter_split_returns_each_row_once_without_false_negatives(spark):
    df = spark.range(3_000).selectExpr("id", "nullif(id % 1000, 0) AS key")
    keys_df = df.where("id % 100 = 0")
    for num_words in (1 << 22, 1):
        candidates, unmatched = (
            split_df.collect()
            for split_df in split_by_bloom_filter(df, keys_df, ["key"], num_words)
        )
        assert sorted(row.id for row in candidates + unmatched) == list(range(3_000))
        assert unmatched and all(row.id % 100 for row in unmatched)
