"""Test the skew-resistant operators against plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import HOUR, NOW, SECOND, by, collect_sorted, make_df
from vacancylake.functions.time import time_slot_index
from vacancylake.operators import graphs, ranking, timelines
from vacancylake.operators.keys import with_new_ids


def random_skewed_key(rng):
    return rng.choice([0, 0, None, rng.randrange(30)])


def random_clustered_timestamp(rng):
    """Return a timestamp from a distribution with ties, slot boundary values and empty slots."""
    return (
        NOW
        + rng.choice([0, 1, 2, 5, 9]) * 3_600 * SECOND
        + rng.randrange(4) * 900 * SECOND
    )


def group_rows(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


def hourly(positions):
    return time_slot_index(F.col(positions.columns[0]), HOUR)


parametrize_slots = pytest.mark.parametrize("slots", [hourly, timelines.even_slots])


def test_even_slots_split_rows_with_the_same_timestamp(spark):
    timestamp_expr = "TIMESTAMP_NTZ '2024-03-10 02:30:00' + greatest(id, 30000) * INTERVAL 1 MICROSECOND"
    df = spark.range(60_000).selectExpr(
        f"{timestamp_expr} AS moment", "id * 1234567890123 AS seq"
    )
    slots = [row[0] for row in df.select(timelines.even_slots(df)).collect()]
    assert slots == sorted(slots)
    assert max(Counter(slots).values()) < len(slots) / 8


@parametrize_slots
def test_runs_group_consecutive_equal_values(spark, slots):
    rng = random.Random(1)
    rows = [
        (
            random_skewed_key(rng),
            random_clustered_timestamp(rng),
            seq,
            rng.choice(["a", "a", "a", "b", None]),
        )
        for seq in range(600)
    ]
    rows += [
        (99, random_clustered_timestamp(rng), seq, "unchanging") for seq in range(20)
    ]
    expected = []
    for key, timeline in group_rows(rows).items():
        runs = [
            list(group)
            for _, group in groupby(sorted(timeline), key=lambda row: row[2])
        ]
        for run_no, (run, next_run) in enumerate(zip(runs, [*runs[1:], None]), 1):
            boundary_seqs = run[0][1], run[-1][1], next_run and next_run[0][1]
            expected.append((key, run_no, run[0][2], len(run), *boundary_seqs))

    df = make_df(spark, "key int, moment timestamp_ntz, seq int, state string", rows)
    slot = slots(df.select("moment", "seq"))
    result_df = timelines.runs(df, ["key"], ["moment", "seq"], F.col("state"), slot)
    columns = "key", "run_no", "value", "length", "first.seq", "last.seq", "next.seq"
    assert collect_sorted(result_df.select(*columns)) == sorted(expected, key=repr)


@parametrize_slots
def test_as_of_join(spark, slots):
    rng = random.Random(2)
    facts = [
        (random_skewed_key(rng), random_clustered_timestamp(rng), seq)
        for seq in range(120)
    ]
    probes = [
        (random_skewed_key(rng), random_clustered_timestamp(rng)) for _ in range(400)
    ]
    history = group_rows(facts)
    expected = {
        (
            key,
            timestamp,
            max((fact for fact in history[key] if fact[0] <= timestamp), default=None),
        )
        for key, timestamp in probes
    }
    probes_df = make_df(spark, "key int, asked timestamp_ntz", probes)
    facts_df = make_df(
        spark, "key int, known timestamp_ntz, seq int", facts + facts[:10]
    )
    slot = slots(probes_df.select("asked"))
    result_df = timelines.as_of_join(
        probes_df, facts_df, ["key"], "asked", ["known", "seq"], slot
    )
    assert Counter(result_df.collect()) == Counter(expected)


def test_row_number_by_id_handles_ids_of_any_magnitude(spark):
    rng = random.Random(3)
    ids = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (8, 17, 41, 63)
        for _ in range(100)
    }
    rows = [(random_skewed_key(rng), row_id) for row_id in ids]
    expected = {
        row_id: row_number
        for members in group_rows(rows).values()
        for row_number, (row_id,) in enumerate(sorted(members), 1)
    }
    numbered_df = ranking.with_row_number_by_id(
        make_df(spark, "key int, id bigint", rows), ["key"], "id", "no"
    )
    assert {row_id: row.no for row_id, row in by(numbered_df, "id").items()} == expected


def test_exact_quantiles(spark):
    rng = random.Random(4)
    rows = [
        (
            random_skewed_key(rng),
            rng.choice([0.0, 2000.0, rng.uniform(1999, 2001), rng.uniform(-9, 1e6)]),
        )
        for _ in range(500)
    ]
    df = make_df(spark, "key int, pay double", [*rows, (0, None)])
    quantiles = {"lowest": 0.0, "third": 1 / 3, "median": 0.5, "highest": 1.0}
    counts_df = ranking.value_counts(df, ["key"], F.col("pay"))
    stats_by_key = by(ranking.exact_quantiles(counts_df, ["key"], quantiles), "key")
    for key, salaries in group_rows(rows).items():
        expected = [
            len(salaries),
            np.mean(salaries),
            *np.quantile(salaries, list(quantiles.values())),
        ]
        assert list(stats_by_key[key][1:]) == pytest.approx(expected)


def test_new_ids_are_distinct_and_do_not_depend_on_partitioning(spark):
    keys_df = spark.range(40_000).toDF("key")
    ids, repartitioned_ids = (
        dict(with_new_ids(keys_df.repartition(n), ["key"], 2**40).collect())
        for n in (1, 7)
    )
    assert ids == repartitioned_ids
    assert len(set(ids.values())) == 40_000
    assert min(ids.values()) > 2**40


@pytest.mark.parametrize("chunk", [graphs.LINKS_PER_CHUNK, 100])
def test_connected_components_of_long_paths_and_hubs_across_tasks(
    spark, small_pieces, chunk
):
    nodes = random.Random(5).sample(range(-500, 5_000), 1_500)
    path = nodes[:1_000]
    star = sorted(nodes[1_000:1_498])
    pair = nodes[1_498:]
    edges = [
        *zip(path, path[1:]),
        *((star[-1], node) for node in star),
        pair,
        pair[::-1],
    ]
    edges_df = make_df(spark, "node long, parent long", map(tuple, edges))
    result_df = graphs.connected_components(edges_df, chunk)
    expected = {
        node: min(component)
        for component in (path, star, pair)
        for node in sorted(component)[1:]
    }
    assert dict(result_df.collect()) == expected


def test_resolve_roots_returns_root_and_depth(spark):
    edges = [(node, node - 1 if node else None) for node in range(70)] + [
        (100, 3),
        (200, None),
    ]
    result_df = graphs.resolve_roots(make_df(spark, "node long, parent long", edges))
    expected = {node: (0, node) for node in range(70)} | {100: (0, 4), 200: (200, 0)}
    assert {
        node: (row.root, row.depth) for node, row in by(result_df, "node").items()
    } == expected
