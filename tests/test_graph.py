"""Tests for graph algorithms on long chains, random graphs and planted communities."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import mean

from linkdrift.graph.category_tree import aggregate_category_trees
from linkdrift.graph.communities import detect_communities
from linkdrift.graph.components import connected_components, cyclic_components
from linkdrift.graph.importance import pagerank
from linkdrift.graph.network import Network
from linkdrift.graph.paths import find_nearest_sources
from linkdrift.graph.redirects import resolve_redirect_chains
from linkdrift.queries.graph import link_communities
from linkdrift.schema import BASE_TABLES, RESULT_TABLES
from linkdrift.session import fork_session
from linkdrift.sources import scratch
from linkdrift.sources.scratch import Saved
from tests.support.plain import ProductionState, compute_shortest_distances
from tests.support.tables import assert_same_rows, create_df, collect_sorted_rows


def create_nodes_df(spark, nodes):
    return create_df(spark, "node bigint", [(node,) for node in nodes])


def create_edges_df(spark, edges):
    return create_df(spark, "tail bigint, head bigint", edges)


def group_nodes_by_label(df, label_col):
    groups = defaultdict(set)
    for row in df.collect():
        groups[row[label_col]].add(row.node)
    return set(map(frozenset, groups.values()))


def generate_random_edges(nodes, num_edges):
    rng = random.Random(1)
    return [(rng.choice(nodes), rng.choice(nodes)) for _ in range(num_edges)]


def test_connected_components(spark):
    edges = [*pairwise(range(200)), *generate_random_edges(range(200, 400), 130)]
    undirected = edges + [edge[::-1] for edge in edges]
    components_df = connected_components(
        create_nodes_df(spark, range(400)), create_edges_df(spark, edges)
    )
    assert group_nodes_by_label(components_df, "component") == {
        frozenset(compute_shortest_distances(undirected, node)) for node in range(400)
    }


def test_cyclic_components(spark):
    edges = [
        *pairwise([*range(40), 0]),
        (39, 40),
        (40, 40),
        (40, 41),
        *generate_random_edges(range(41, 120), 110),
    ]
    reachable = {node: compute_shortest_distances(edges, node) for node in range(120)}
    cycle_nodes = {src for src, dst in edges if src in reachable[dst]}
    expected = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in cycle_nodes
    }
    assert (
        group_nodes_by_label(
            cyclic_components(create_edges_df(spark, edges)), "component"
        )
        == expected
    )


def test_find_nearest_sources_traverses_full_graph_depth(spark):
    edges = [*pairwise(range(22)), (50, 3), (60, 3), (70, 71)]
    sources = [0, 50, 60]
    edges += [(src, dst) for src in range(22) for dst in range(src + 1)]
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, depth in compute_shortest_distances(edges, source).items():
            candidates_by_node[node].append((depth, source))
    nearest_df = find_nearest_sources(
        create_nodes_df(spark, sources), create_edges_df(spark, edges)
    )
    assert collect_sorted_rows(nearest_df) == sorted(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


def test_pagerank_recovers_from_shuffle_and_cache_loss(at_scale, monkeypatch):
    nodes_df = create_nodes_df(at_scale, range(50))
    edges_df = create_edges_df(at_scale, generate_random_edges(range(50), 120))
    expected = pagerank(nodes_df, edges_df, iterations=4).collect()
    spark_env = at_scale._jvm.org.apache.spark.SparkEnv.get()
    original_replace = Saved.replace

    def replace_after_executor_loss(checkpoint, df, **metrics):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in at_scale._jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)
        return original_replace(checkpoint, df, **metrics)

    monkeypatch.setattr(Saved, "replace", replace_after_executor_loss)
    assert_same_rows(pagerank(nodes_df, edges_df, iterations=4).collect(), expected)


def test_resolves_long_redirect_chains(spark):
    chains = [range(101), range(200, 220), [*range(300, 340), 320]]
    redirects = [
        (page, "open", target, 1)
        for chain in chains
        for page, target in pairwise(chain)
    ]
    redirects += [(100, "resolved", 1000, 1), (219, "broken", None, 1)]
    resolved_df = resolve_redirect_chains(
        create_df(
            spark,
            "page_id bigint, status string, reached bigint, hops bigint",
            redirects,
        )
    )
    assert collect_sorted_rows(resolved_df) == [
        *((page, "resolved", 1000, 101 - page) for page in range(101)),
        *((page, "broken", None, None) for page in range(200, 220)),
        *((page, "loop", None, None) for page in range(300, 340)),
    ]


def test_detects_planted_communities_despite_hub(spark):
    communities = [range(start, start + 25) for start in range(0, 200, 25)]
    hub = 200
    isolated_node = 201
    edges = [
        edge
        for community in communities
        for edge in generate_random_edges(community, 200)
    ]
    edges += [(node, hub) for node in range(200)] + generate_random_edges(
        range(200), 30
    )
    communities_df = detect_communities(
        create_nodes_df(spark, range(202)), create_edges_df(spark, edges)
    )
    assert group_nodes_by_label(
        communities_df.filter(f"node != {hub}"), "community"
    ) == set(map(frozenset, [*communities, [isolated_node]]))


def test_label_propagation_runs_until_convergence(spark):
    # Edge weights increase along the path, so the last node's label must propagate through the entire path.
    edges = [(node, node + 1) for node in range(15) for _ in range(node + 1)]
    edges += [
        (100, 101),
        *((200, leaf) for leaf in range(201, 210)),
        *pairwise([*range(300, 306), 300]),
    ]
    nodes = sorted({node for edge in edges for node in edge})
    labels = dict(
        detect_communities(
            create_nodes_df(spark, nodes), create_edges_df(spark, edges)
        ).collect()
    )
    assert len({labels[node] for node in range(16)}) == 1
    for node in nodes:
        votes = Counter(labels[sum(edge) - node] for edge in edges if node in edge)
        assert votes[labels[node]] == max(votes.values())


def test_converged_communities_stop_sending_votes_while_others_propagate(
    spark, monkeypatch
):
    original_send, message_counts = Network.send, []

    def spy_send(network, values):
        messages_df = original_send(network, values)
        message_counts.append(messages_df.count())
        return messages_df

    monkeypatch.setattr(Network, "send", spy_send)
    edges = [(node, node + 1) for node in range(10) for _ in range(node + 1)]
    edges += [
        edge
        for start in range(100, 300, 10)
        for edge in generate_random_edges(range(start, start + 10), 60)
    ]
    detect_communities(
        create_nodes_df(spark, range(300)), create_edges_df(spark, edges)
    )
    assert message_counts[0] > len(edges) > 5 * message_counts[-1]


def test_communities_are_independent_of_recounts_and_hub_splitting(
    spark, at_scale, monkeypatch
):
    edges = [
        edge
        for start in range(0, 60, 12)
        for edge in generate_random_edges(range(start, start + 12), 50)
    ]
    edges += [(node, 60) for node in range(60)]
    results = []
    for session, recount_threshold in (
        (spark, 0),
        (fork_session(at_scale, {"spark.sql.shuffle.partitions": "8"}), 2),
    ):
        monkeypatch.setattr(
            "linkdrift.graph.communities.RECOUNT_SHARE", recount_threshold
        )
        results.append(
            sorted(
                detect_communities(
                    create_nodes_df(session, range(61)), create_edges_df(session, edges)
                ).collect()
            )
        )
    assert results[0] == results[1]


def test_most_vote_recounts_send_only_deltas(spark, monkeypatch):
    original_send, input_row_counts = Network.send, []

    def spy_send(network, values):
        input_row_counts.append(values.count())
        return original_send(network, values)

    monkeypatch.setattr(Network, "send", spy_send)
    monkeypatch.setattr("linkdrift.graph.communities.RECOUNT_SHARE", 0)
    edges = [(node, node + 1) for node in range(9) for _ in range(node + 1)]
    edges += [(10, leaf) for leaf in range(11, 20)]
    communities_df = detect_communities(
        create_nodes_df(spark, range(20)), create_edges_df(spark, edges)
    )
    assert group_nodes_by_label(communities_df, "community") == {
        frozenset(range(10)),
        frozenset(range(10, 20)),
    }
    assert input_row_counts[0] == 20
    assert input_row_counts.count(20) < len(input_row_counts) / 2


def test_incremental_vote_counts_recover_from_shuffle_and_cache_loss(
    spark, monkeypatch
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_discard = Saved.discard

    def discard_with_executor_loss(checkpoint):
        original_discard(checkpoint)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)

    monkeypatch.setattr(Saved, "discard", discard_with_executor_loss)
    monkeypatch.setattr("linkdrift.graph.communities.RECOUNT_SHARE", 0)
    edges = [(node, node + 1) for node in range(5) for _ in range(node + 1)]
    communities_df = detect_communities(
        create_nodes_df(spark, range(6)), create_edges_df(spark, edges)
    )
    assert group_nodes_by_label(communities_df, "community") == {frozenset(range(6))}


def test_task_count_scales_with_vote_count(spark, monkeypatch):
    original_send, task_counts = Network.send, set()

    def spy_send(network, values):
        task_counts.add(network.task_count())
        return original_send(network, values)

    monkeypatch.setattr(Network, "send", spy_send)
    monkeypatch.setattr("linkdrift.graph.communities.MAX_TASK_VOTES", 4)
    detect_communities(
        create_nodes_df(spark, range(11)),
        create_edges_df(spark, [(10, leaf) for leaf in range(10)]),
    )
    assert task_counts == {5}


def test_iteration_with_hub_runs_as_single_job_to_avoid_recomputing_votes(
    at_scale, monkeypatch
):
    scheduler = at_scale._jsc.sc().dagScheduler()
    job_counts = []

    def spy_checkpoint(df, *args, **metrics):
        jobs_before = scheduler.numTotalJobs()
        checkpoint = Saved(df, *args, **metrics)
        if "harmony" in metrics:
            job_counts.append(scheduler.numTotalJobs() - jobs_before)
        return checkpoint

    monkeypatch.setattr("linkdrift.graph.communities.Saved", spy_checkpoint)
    communities_df = detect_communities(
        create_nodes_df(at_scale, range(3)),
        create_edges_df(at_scale, [(0, 1), (0, 2)] * 15),
    )
    assert group_nodes_by_label(communities_df, "community") == {frozenset(range(3))}
    assert set(job_counts) == {1}
    assert communities_df.sparkSession is at_scale
    assert at_scale.conf.get("spark.sql.adaptive.enabled") == "true"


def test_first_iteration_does_not_reshuffle_edges(at_scale):
    with Network(
        create_edges_df(at_scale, generate_random_edges(range(1000), 30_000))
    ) as network:
        messages_df = network.send(create_nodes_df(at_scale, range(1000)))
        assert messages_df.rdd.getNumPartitions() == network.task_count() == 2


def build_category_trees(spark, edges, page_memberships):
    """Return the tree aggregates by category and the set of all (page, category) memberships.

    `edges` holds (parent, child) pairs. Category n has page ID n, and page n is outdated by n seconds.
    """
    categories = {category for edge in edges for category in edge}
    memberships = {(child, parent) for parent, child in edges} | set(page_memberships)
    totals_df = aggregate_category_trees(
        create_df(
            spark,
            BASE_TABLES["page"],
            [(category_id, 14, str(category_id), None) for category_id in categories],
        ),
        create_df(
            spark,
            BASE_TABLES["categorylinks"],
            [(page, str(category)) for page, category in memberships],
        ),
        create_df(
            spark,
            RESULT_TABLES["pageoutdatedness"],
            {(page, page) for page, _ in memberships},
        ),
    )
    return {
        int(category): tuple(values) for category, *values, _ in totals_df.collect()
    }, memberships


def test_category_trees_with_diamonds_and_cycles_do_not_double_count(
    at_scale, monkeypatch
):
    monkeypatch.setattr("linkdrift.graph.chains.SEGMENT_NODES", 3)
    rng = random.Random(1)
    edges = [
        (max(0, child - rng.randint(1, 9)), child)
        for child in range(1, 120)
        for _ in range(rng.randint(1, 2))
    ]
    edges += [(30, 30), *((child, parent) for parent, child in edges[::25])]
    actual, memberships = build_category_trees(
        at_scale, edges, [(1000 + n // 3, rng.randrange(125)) for n in range(400)]
    )
    expected = {}
    for category in {category for _, category in memberships}:
        subtree = compute_shortest_distances(edges, category)
        pages = {
            page for page, page_category in memberships if page_category in subtree
        }
        expected[category] = len(subtree), len(pages), max(pages)
    assert actual == expected


def test_deep_category_tree_is_aggregated_in_linear_space(compiled, monkeypatch):
    depth = 5000
    original_write = scratch._written
    row_counts = []

    def spy_write(df, path):
        written_df = original_write(df, path)
        row_counts.append(written_df.count())
        return written_df

    empty_cycles_df = create_df(compiled, "category string, cycle_name string", [])
    monkeypatch.setattr(
        "linkdrift.graph.category_tree.cycle_groups", lambda _hierarchy: empty_cycles_df
    )
    monkeypatch.setattr(scratch, "_written", spy_write)
    page_memberships = [
        (depth + level, category)
        for level in range(depth)
        for category in (level, level // 2)
    ]
    actual, _ = build_category_trees(
        compiled, list(pairwise(range(depth))), page_memberships
    )
    assert actual == {
        level: (depth - level, 2 * (depth - level) - 1, 2 * depth - 1)
        for level in range(depth)
    }
    assert max(row_counts) <= 3 * depth


def test_link_communities_reports_outdatedness_per_community(at_scale, wiki, odd_dir):
    report = link_communities(at_scale, odd_dir).collect()
    outdatedness_by_page = dict(ProductionState.of(wiki).pageoutdatedness)
    communities = defaultdict(list)
    for row in report:
        communities[row.community_id].append(row.page_id)
    expected = []
    for pages in communities.values():
        gaps = {
            page: outdatedness_by_page[page]
            for page in sorted(pages)
            if page in outdatedness_by_page
        }
        gap_stats = (
            (float(mean(gaps.values())), max(gaps.values()), max(gaps, key=gaps.get))
            if gaps
            else (None,) * 3
        )
        expected += [
            (page, min(pages), len(pages), len(gaps), *gap_stats) for page in pages
        ]
    assert_same_rows(report, expected)
    assert sorted(row.page_id for row in report) == sorted(
        page[0] for page in wiki["wiki_page"]
    )
