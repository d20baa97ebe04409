"""Tests comparing graph operators with plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from lendlake.networks.readers import reader_communities
from lendlake.networks.staff import management_chain
from lendlake.operators import communities
from lendlake.operators.components import connected_components
from lendlake.operators.pagerank import pagerank
from lendlake.operators.reachability import find_reachable_nodes
from lendlake.operators.sets import SetFamily
from lendlake.session import literal_rows
from tests.support import (
    assert_matches_job_sql,
    assert_rows,
    write_dataset,
    rows_of,
    settings,
)


@pytest.mark.parametrize(
    ("reach", "branching"), [(1, 1), (4, 1.3), (150, 1), (150, 1.3)]
)
def test_reachability_across_range_partitions(scattered, reach, branching):
    rng = random.Random(reach)
    edges = [(None, start) for start in (1, 2, 3, 400)]
    for node in range(1000):
        out_degree = int(branching + rng.random())
        edges += [
            (node, node + rng.randint(1, reach))
            for _ in range(out_degree)
            if node != 900
        ]
    reachable = {None}
    for source, target in sorted(edges, key=lambda edge: edge[1]):
        if source in reachable:
            reachable.add(target)
    rows = [("g", *edge) for edge in edges]
    with settings(scattered, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        result = find_reachable_nodes(
            literal_rows(scattered, rows, "group string, source long, target long")
        )
    assert_rows(result, [(node,) for node in reachable - {None}])


@pytest.mark.parametrize("task_edges", [0, 100, 10_000])
def test_connected_components_on_long_chain_star_and_pairs(spark, task_edges):
    chain = random.Random(0).sample(range(300), 300)
    groups = [chain, range(1000, 1400), *([n, n + 1] for n in range(2000, 2020, 2))]
    edges = [
        *pairwise(chain),
        *((group[-1], node) for group in groups[1:] for node in group),
    ]
    result = connected_components(
        literal_rows(spark, edges, "a int, b int"), task_edges
    )
    assert_rows(
        result, [(node, min(group), len(group)) for group in groups for node in group]
    )


def test_pagerank_matches_reference_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 1), (1, 3, 1), (2, 3, 5), (4, 0, 1)]
    out_weights = Counter(source for source, _, weight in edges for _ in range(weight))
    scores = [1 / 6] * 6
    for _ in range(4):
        dangling_mass = sum(
            score for node, score in enumerate(scores) if node not in out_weights
        )
        scores = [
            (0.2 + 0.8 * dangling_mass) / 6
            + sum(
                0.8 * scores[s] * w / out_weights[s]
                for s, target, w in edges
                if target == node
            )
            for node in range(6)
        ]
    edges_df = literal_rows(spark, edges, "source long, target long, weight long")
    assert_rows(
        pagerank(spark.range(6).toDF("node"), edges_df, 4, 0.8), enumerate(scores)
    )


def test_management_chain_handles_deep_broken_and_cyclic_hierarchies(spark, tmp_path):
    managers = {n: n + 1 for n in range(100)} | {70: 70, 80: 999, 99: 92}
    source = write_dataset(
        tmp_path,
        branch=[(f"B{n}", f"E{manager}") for n, manager in managers.items()],
        employees=[{"emp_id": f"E{n}", "branch_id": f"B{n}"} for n in range(101)],
    )
    chains = management_chain(spark, source)
    assert_matches_job_sql(chains, source, management_chain)
    assert dict(rows_of(chains.groupBy("ending").count())) == {
        "top": 71,
        "broken": 11,
        "cycle": 19,
    }


def test_detects_planted_communities_despite_title_shared_by_all_readers(
    spark, tmp_path
):
    rng = random.Random(0)
    loans = [
        (f"{group}{member}", title)
        for group in "ABCDE"
        for member in range(30)
        for title in ["Bestseller", *(f"{group}-{n}" for n in rng.sample(range(10), 7))]
    ]
    source = write_dataset(
        tmp_path,
        members={(member,) for member, _ in loans},
        issued_status=[
            (f"L{n}", *loan) for n, loan in enumerate([*loans, ("stranger", "A-1")])
        ],
    )
    assignments = rows_of(reader_communities(spark, source))
    assert len(assignments) == 150
    for member, community, size, signature, title_count, shared_count in assignments:
        assert member[0] == community[0] == signature[0]
        assert (size, title_count, shared_count) == (30, 8, 8)


@pytest.mark.parametrize("block_links", [100, 1_000_000])
def test_communities_match_reference_with_at_most_one_message_per_block_pair(
    scattered, monkeypatch, block_links
):
    rng = random.Random(0)
    edges = {
        (number, item)
        for number in range(80)
        for item in (0, *rng.sample(range(50), 4))
    }
    edges |= {(0, item) for item in range(50)}
    family = SetFamily.of(literal_rows(scattered, edges, "number int, item int"))
    set_items = defaultdict(list)
    item_sets = defaultdict(list)
    for set_id, item_id in rows_of(family.entries, "set_id", "item_id"):
        set_items[set_id].append(item_id)
        item_sets[item_id].append(set_id)

    def propagate_labels(adjacency: dict, labels: dict) -> tuple[dict, float]:
        volumes = Counter(
            labels[n] for neighbours in adjacency.values() for n in neighbours
        )
        new_labels, total_gain = {}, 0
        for node, neighbours in adjacency.items():
            gain, new_labels[node] = max(
                (count - len(neighbours) * (volumes[community] / len(edges)), community)
                for community, count in Counter(map(labels.get, neighbours)).items()
            )
            total_gain += gain
        return new_labels, total_gain / len(edges)

    set_labels = {node: min(items) for node, items in set_items.items()}
    for _ in range(2):
        set_labels, expected = propagate_labels(
            set_items, propagate_labels(item_sets, set_labels)[0]
        )

    original = communities._BipartiteSide.parcels
    message_counts = []

    def spy_messages(side):
        messages = original(side)
        message_counts.append(messages.count())
        return messages

    monkeypatch.setattr(communities._BipartiteSide, "parcels", spy_messages)
    assignments, modularity = communities.communities(family, 2, 0, block_links)
    assert_rows(
        assignments,
        [(node, len(set_items[node]), set_labels[node]) for node in set_items],
    )
    assert modularity == pytest.approx(expected, abs=1e-6)
    num_blocks = max(
        scattered.sparkContext.defaultParallelism, len(edges) // block_links + 1
    )
    assert len(message_counts) == 4 and max(message_counts) <= num_blocks**2


def test_reader_communities_is_empty_for_empty_input(spark, empty_source):
    assert reader_communities(spark, empty_source).isEmpty()
