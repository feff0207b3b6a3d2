"""Check the mining queries against brute-force reference implementations on full tables."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, combinations_with_replacement

from tagweave.plans import dense, streams, topics, watchlists
from tests import brute_force as brute
from tests.support import assert_rows_equal, parametrize_query, collect_rows


def mine_archive_topics(data_dir):
    posts = brute.read_posts(data_dir)
    return posts, [topic.graph for topic in brute.mine(brute.tag_graph(posts))]


def mine_topics_by_day(data_dir):
    posts_by_day = defaultdict(list)
    for post in brute.read_posts(data_dir):
        if post.row["created_at"]:
            posts_by_day[post.row["created_at"].date()].append(post)
    return {
        day: brute.mine(brute.tag_graph(posts)) for day, posts in posts_by_day.items()
    }


def report_path(dataset, rank):
    return f"{dataset}/{dataset}.{rank or 'DENSEST'}.subgr.json"


def densest_subgraph_degrees(graph):
    return brute.degrees(brute.best_state(brute.batch_states(graph))[1]).items()


@parametrize_query(topics.mine_topics)
def test_mine_topics(result, data_dir):
    posts = [
        post for group in brute.read_captured_posts(data_dir).values() for post in group
    ]
    ranked_topics = enumerate(brute.mine(brute.tag_graph(posts)))
    expected = [
        (rank, *brute.build_report(topic.graph, posts).values())
        for rank, topic in ranked_topics
    ]
    assert_rows_equal(result, expected)


@parametrize_query(topics.mine_topics_per_dataset)
def test_mine_topics_per_dataset(result, data_dir):
    expected = []
    for dataset, posts in brute.read_captured_posts(data_dir).items():
        for rank, topic in enumerate(brute.mine(brute.tag_graph(posts))):
            _, n_users, n_posts, nodes, edges = brute.build_report(
                topic.graph, posts
            ).values()
            path = report_path(dataset, rank)
            expected.append(
                (dataset, rank, path, len(nodes), len(edges), n_users, n_posts)
            )
    assert_rows_equal(result, expected)


@parametrize_query(topics.rerun_report_folder)
def test_rerun_report_folder(result, data_dir):
    graph = brute.tag_graph(brute.read_posts(data_dir))
    latest_by_rank = dict(enumerate(brute.mine(graph))) | dict(
        enumerate(brute.mine(graph, 2, 0.1, None))
    )
    expected = [
        (report_path("posts", rank), rank, len(g), brute.size(g), brute.density(g))
        for rank, (g, _, _) in latest_by_rank.items()
    ]
    assert_rows_equal(result, expected)


@parametrize_query(topics.mine_topic_tables)
def test_mine_topic_tables(result, data_dir):
    posts = brute.read_posts(data_dir)
    post_ids = brute.ids_by_tag(posts, "post_id")
    user_ids = brute.ids_by_tag(posts, "user_id")
    members = brute.member_rows(brute.mine(brute.tag_graph(posts)))
    expected = [
        (rank, tag, degree, len(post_ids[tag]), len(user_ids[tag]))
        for rank, tag, degree in members
    ]
    assert_rows_equal(result, expected)


@parametrize_query(topics.weighted_densest_subgraph)
def test_weighted_densest_subgraph(result, data_dir):
    graph = brute.weighted_tag_graph(brute.read_posts(data_dir))
    assert_rows_equal(result, densest_subgraph_degrees(graph))


@parametrize_query(topics.denoised_topics)
def test_denoised_topics(result, data_dir):
    raw_tags = [row["tag"] for row in brute.read(data_dir, "blocked_tags")]
    blocked_tags = {tag.lower() for tag in raw_tags if tag is not None}
    users_by_pair = defaultdict(set)
    for post in brute.read_posts(data_dir):
        for pair in combinations(sorted(post.tags - blocked_tags), 2):
            users_by_pair[pair] |= {post.user_id} - {None}
    graph = brute.graph_of(
        pair for pair, users in users_by_pair.items() if len(users) >= 2
    )
    assert_rows_equal(result, brute.member_rows(brute.mine(graph)))


@parametrize_query(topics.overlapping_topics)
def test_overlapping_topics(result, data_dir):
    edges = set(brute.sorted_edges(brute.tag_graph(brute.read_posts(data_dir))))
    mined_topics = []
    while edges and len(mined_topics) < 4:
        mined_topics.append(brute.extract_topic(brute.graph_of(edges)))
        edges -= set(brute.sorted_edges(mined_topics[-1].graph))
    assert_rows_equal(result, brute.member_rows(mined_topics))


@parametrize_query(topics.topics_around_top_tags)
def test_topics_around_top_tags(result, data_dir):
    posts = brute.read_posts(data_dir)
    graph = brute.tag_graph(posts)
    post_ids = brute.ids_by_tag(posts, "post_id")
    expected = []
    for seed in sorted(post_ids, key=lambda tag: (-len(post_ids[tag]), tag))[:10]:
        neighbourhood = brute.induced_subgraph(graph, graph.get(seed, {}))
        if brute.size(neighbourhood):
            expected += [
                (seed, *row)
                for row in brute.degrees(
                    brute.extract_topic(neighbourhood).graph
                ).items()
            ]
    assert_rows_equal(result, expected)


@parametrize_query(topics.dense_user_tag_block)
def test_dense_user_tag_block(result, data_dir):
    audiences = brute.ids_by_tag(brute.read_posts(data_dir), "user_id").items()
    graph = brute.graph_of(
        (("tag", t), ("user", str(u))) for t, users in audiences for u in users
    )
    expected = [(*vertex, degree) for vertex, degree in densest_subgraph_degrees(graph)]
    assert_rows_equal(result, expected)


@parametrize_query(topics.topic_true_reach)
def test_topic_true_reach(result, data_dir):
    posts, topic_graphs = mine_archive_topics(data_dir)
    post_ids = brute.ids_by_tag(posts, "post_id")
    user_ids = brute.ids_by_tag(posts, "user_id")
    expected = []
    for rank, topic in enumerate(topic_graphs):
        id_sets = [
            [ids_by_tag[tag] for tag in topic] for ids_by_tag in (post_ids, user_ids)
        ]
        distinct_counts = [len(set().union(*sets)) for sets in id_sets]
        expected.append(
            (
                rank,
                len(topic),
                *distinct_counts,
                *(sum(map(len, sets)) for sets in id_sets),
            )
        )
    assert_rows_equal(result, expected)


@parametrize_query(topics.assign_posts_to_topics)
def test_assign_posts_to_topics(result, data_dir):
    posts, topic_graphs = mine_archive_topics(data_dir)
    post_ids = brute.ids_by_tag(posts, "post_id")
    matches = defaultdict(Counter)
    for rank, topic in enumerate(topic_graphs):
        for post_id in (post_id for tag in topic for post_id in post_ids[tag]):
            matches[post_id][rank] += 1
    expected = [
        (i, *ranks.most_common(1)[0], len(ranks)) for i, ranks in matches.items()
    ]
    assert_rows_equal(result, expected)


@parametrize_query(topics.topic_links)
def test_topic_links(result, data_dir):
    posts, topic_graphs = mine_archive_topics(data_dir)
    expected = []
    for a, b in combinations_with_replacement(range(len(topic_graphs)), 2):
        links = [
            (frozenset((x, y)), post.post_id)
            for post in posts
            for x in post.tags & topic_graphs[a].keys()
            for y in post.tags & topic_graphs[b].keys() - {x}
        ]
        expected.append(
            (a, b, len({e for e, _ in links}), len({i for _, i in links} - {None}))
        )
    assert_rows_equal(result, expected)


@parametrize_query(topics.topic_outskirts)
def test_topic_outskirts(result, data_dir):
    posts, topic_graphs = mine_archive_topics(data_dir)
    graph, expected = brute.tag_graph(posts), []
    for rank, topic in enumerate(topic_graphs):
        link_counts = Counter(
            tag for member in topic for tag in graph[member] if tag not in topic
        )
        top_neighbours = sorted(
            link_counts.items(), key=lambda item: (-item[1], item[0])
        )[:10]
        expected += [
            (rank, i, tag, n, n / len(topic))
            for i, (tag, n) in enumerate(top_neighbours, 1)
        ]
    assert_rows_equal(result, expected)


@parametrize_query(topics.daily_topics)
def test_daily_topics(result, data_dir):
    topics_by_day = mine_topics_by_day(data_dir).items()
    expected = [
        (day, *row)
        for day, day_topics in topics_by_day
        for row in brute.member_rows(day_topics)
    ]
    assert_rows_equal(result, expected)


@parametrize_query(topics.topic_lineage)
def test_topic_lineage(result, data_dir):
    topics_by_day = {
        day: [set(t.graph) for t in day_topics]
        for day, day_topics in mine_topics_by_day(data_dir).items()
    }
    expected = [
        (
            day,
            rank,
            prev_rank,
            len(tags & prev_tags),
            len(tags & prev_tags) / len(tags | prev_tags),
        )
        for day, day_topics in topics_by_day.items()
        for rank, tags in enumerate(day_topics)
        for prev_rank, prev_tags in enumerate(
            topics_by_day.get(day - timedelta(days=1), [])
        )
        if tags & prev_tags
    ]
    assert_rows_equal(result, expected)


@parametrize_query(watchlists.cap_subgraphs)
def test_cap_subgraphs(result, data_dir):
    posts = brute.read_posts(data_dir)
    graph = brute.tag_graph(posts)
    used_tags = brute.ids_by_tag(posts, "post_id").keys()
    expected = [
        (list_id, *row)
        for list_id, tags in brute.read_watchlists(data_dir).items()
        for row in brute.degrees(
            brute.cap_graph(brute.induced_subgraph(graph, tags & used_tags))[0]
        ).items()
    ]
    assert_rows_equal(result, expected)


@parametrize_query(dense.densest_subgraph)
def test_densest_subgraph(result, data_dir):
    assert_rows_equal(
        result, densest_subgraph_degrees(brute.read_stored_graph(data_dir))
    )


def reference_peeling_summary(data_dir, epsilon):
    states = brute.batch_states(brute.read_stored_graph(data_dir), epsilon)
    best_round, subgraph = brute.best_state(states)
    n_steps = sum(len(state) > 1 for state in states)
    return (
        n_steps,
        best_round,
        len(subgraph),
        brute.size(subgraph),
        brute.density(subgraph),
    )


@parametrize_query(dense.epsilon_sweep)
def test_epsilon_sweep(result, data_dir):
    assert_rows_equal(
        result,
        [
            (e, *reference_peeling_summary(data_dir, e))
            for e in (0.0, 0.05, 0.1, 0.5, 1.0)
        ],
    )


@parametrize_query(dense.best_round)
def test_best_round(result, data_dir):
    assert_rows_equal(result, [reference_peeling_summary(data_dir, 0.1)[1:]])


@parametrize_query(dense.densest_min_degree)
def test_densest_min_degree(result, data_dir):
    _, subgraph = brute.best_state(
        brute.min_degree_states(brute.read_stored_graph(data_dir))
    )
    assert_rows_equal(result, brute.degrees(subgraph).items())


@parametrize_query(dense.near_optimal_densest)
def test_near_optimal_densest(result, data_dir):
    graph = brute.read_stored_graph(data_dir)
    vertex_degrees = dict(collect_rows(result))
    assert vertex_degrees == brute.degrees(
        brute.drop_isolated(brute.induced_subgraph(graph, vertex_degrees))
    )
    # For any fractional assignment of edges to their endpoints, the maximum vertex load
    # is an upper bound on the density of every subgraph.
    load = Counter()
    edges = brute.sorted_edges(graph)
    n_passes = 200
    for edge in edges * n_passes:
        load[min(edge, key=load.__getitem__)] += 1
    assert (
        brute.density(brute.induced_subgraph(graph, vertex_degrees))
        >= 0.9 * max(load.values()) / n_passes
    )


@parametrize_query(dense.mine_stored_graph)
def test_mine_stored_graph(result, data_dir):
    assert_rows_equal(
        result, brute.member_rows(brute.mine(brute.read_stored_graph(data_dir)))
    )


@parametrize_query(dense.removal_order)
def test_removal_order(result, data_dir):
    assert_rows_equal(result, brute.exit_rows(brute.read_stored_graph(data_dir)))


@parametrize_query(dense.mining_trace)
def test_mining_trace(result, data_dir):
    assert_rows_equal(
        result, brute.trace_rows(brute.mine(brute.read_stored_graph(data_dir)))
    )


@parametrize_query(dense.subgraph_summary)
def test_subgraph_summary(result, data_dir):
    assert_rows_equal(
        result, brute.summary_rows(brute.mine(brute.read_stored_graph(data_dir)))
    )


@parametrize_query(streams.stream_topics)
def test_stream_topics(result, data_dir):
    graph = brute.tag_graph(brute.read_posts(data_dir, "post_arrivals"))
    assert_rows_equal(result, brute.member_rows(brute.mine(graph)))


@parametrize_query(dense.dense_subgraphs)
def test_dense_subgraphs(result, data_dir):
    weights = defaultdict(set)
    for row in brute.read(data_dir, "stored_edges"):
        weights[frozenset((row["src"], row["dst"]))] |= {row["weight"]} - {None}
    expected = [
        (rank, *edge, max(weights[frozenset(edge)], default=None))
        for rank, topic in enumerate(brute.mine(brute.read_stored_graph(data_dir)))
        for edge in brute.sorted_edges(topic.graph)
    ]
    assert_rows_equal(result, expected)
