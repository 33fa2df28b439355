"""Tests comparing fuzzy matching and connected components with brute-force results. All data is synthetic."""

import itertools
import random

import pytest

from rosterpost.operators import components
from rosterpost.operators.similarity import (
    LONG_TEXT_THRESHOLD,
    SMALL_BLOCK_THRESHOLD,
    find_similar_pairs,
    explode_signatures,
)
from rosterpost.plans.duplicates import (
    find_candidate_pairs,
    cluster_members,
    build_merge_proposals,
)
from rosterpost.queries.duplicates import duplicate_member_pairs, merged_members
from rosterpost.queries.emails import email_domain_typos
from rosterpost.sources.layouts import CONTACTS, JOBS
from tests.support import (
    STATEMENTS,
    assert_matches_sql,
    bag,
    run_named_sql,
    edit_distance,
    make_df,
    write_tables,
)


def add_typos(rng: random.Random, word: str, alphabet: str) -> str:
    for _ in range(rng.randrange(4)):
        position = rng.randint(0, len(word))
        word = (
            word[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + word[position + rng.randrange(2) :]
        )
    return word


@pytest.mark.parametrize("small_block", [1, 1000])
def test_find_similar_pairs_matches_brute_force_edit_distance(spark, small_block):
    rng, alphabet = random.Random(4), "abéж𐐨"
    blocks = {}
    for length in (
        0,
        2,
        7,
        LONG_TEXT_THRESHOLD - 1,
        LONG_TEXT_THRESHOLD + 1,
        LONG_TEXT_THRESHOLD + 3,
        90,
    ):
        word = "".join(rng.choices(alphabet, k=length))
        blocks[length] = sorted({add_typos(rng, word, alphabet) for _ in range(35)})
    expected = [
        (block, (a,), (b,), distance)
        for block, words in blocks.items()
        for a, b in itertools.combinations(words, 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    df = make_df(
        spark,
        [(block, word) for block, words in blocks.items() for word in words],
        "block bigint, word string",
    )
    assert bag(find_similar_pairs(df, ["block"], "word", 2, small_block)) == bag(
        expected
    )


def test_long_common_prefix_does_not_cause_signature_skew(spark):
    rng = random.Random(5)
    alphabet = "abcdefghijklmnop"
    prefix = "see the note on file about this member, who asked that " * 2
    notes = [prefix + "".join(rng.choices(alphabet, k=12)) for _ in range(3000)]
    near_duplicates = {note: note[:-5] + "z" + note[-4:-1] for note in notes[:20]}
    df = make_df(
        spark,
        [(1, note) for note in (*notes, *near_duplicates.values())],
        "block bigint, word string",
    )
    signature_counts_df = (
        explode_signatures(df, ["block"], "word", 2).groupBy("_signature").count()
    )
    assert (
        signature_counts_df.selectExpr("max(count)").first()[0] <= SMALL_BLOCK_THRESHOLD
    )
    expected = [(1, (min(pair),), (max(pair),), 2) for pair in near_duplicates.items()]
    assert bag(find_similar_pairs(df, ["block"], "word", 2)) == bag(expected)


def reference_connected_components(
    edges: list[tuple[int, int]],
) -> list[tuple[int, int, int]]:
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_handles_long_chains_stars_and_cycles(
    spark, monkeypatch, edges_per_task
):
    rng = random.Random(6)
    edges = [
        *itertools.pairwise(range(200)),
        *itertools.pairwise(rng.sample(range(1000, 9000), 300)),
        *((-1, leaf) for leaf in range(10_000, 10_200)),
        *(
            (rng.randrange(20_000, 20_150), rng.randrange(20_000, 20_150))
            for _ in range(80)
        ),
        (2**63 - 1, 2**63 - 1),
    ]
    levels = []
    original_merge = components._merge_within_tasks
    monkeypatch.setattr(
        components,
        "_merge_within_tasks",
        lambda df, level: levels.append(level) or original_merge(df, level),
    )
    components_df = components.connected_components(
        make_df(spark, edges, "a bigint, b bigint"), edges_per_task
    )
    assert bag(components_df) == bag(reference_connected_components(edges))
    assert (1 < len(levels) <= 6) if edges_per_task < len(edges) else levels == [0]


def test_similar_names_yield_all_candidate_pairs_and_one_merge_proposal(spark):
    names = ["Jo"] * 12 + [" JOE"] * 3 + ["Joelle", "Joel", "Zachary"]
    contacts = [
        {"member_id": member, "first_name": name, "last_name": "Doe"}
        for member, name in enumerate(names)
    ]
    jobs = [
        {"member_id": member, "birth_date": "3/5/68"} for member in range(len(names))
    ]
    tables = make_df(spark, contacts, CONTACTS.schema), make_df(
        spark, jobs, JOBS.schema
    )
    expected = [
        (a, b, distance)
        for (a, name_a), (b, name_b) in itertools.combinations(
            enumerate(name.strip().lower() for name in names), 2
        )
        if (distance := edit_distance(name_a, name_b)) <= 2
    ]
    assert bag(
        find_candidate_pairs(*tables, rows_per_lane=10).drop("birth_day")
    ) == bag(expected)
    assert bag(build_merge_proposals(*tables)) == bag(
        [(0, list(range(17)), "Jo", "Doe", False, [])]
    )


@pytest.mark.parametrize(
    "query", [duplicate_member_pairs, merged_members, email_domain_typos]
)
def test_finds_all_matches_in_large_name_and_domain_blocks(spark, tmp_path, query):
    rng = random.Random(9)
    domains = ["mail.example", "mall.example", "a" * LONG_TEXT_THRESHOLD + ".example"]
    contacts = [
        {
            "member_id": member,
            "first_name": add_typos(
                rng, "".join(rng.choices("abcdé", k=3)) * 3, "abcdé"
            ),
            "last_name": rng.choice(["Doe"] * 5 + ["Does", "Roe", "Other"]),
            "home_email": f"{member}@{add_typos(rng, rng.choice(domains), 'ailé')}",
        }
        for member in range(600)
    ]
    jobs = [
        {"member_id": member, "birth_date": rng.choice(["3/5/68", "3/6/68"])}
        for member in range(600)
    ]
    folder = write_tables(tmp_path, member_contacts=contacts, member_jobs=jobs)
    assert len(run_named_sql(folder, query.__name__)) > 20
    assert_matches_sql(query(spark, folder), folder, STATEMENTS[query.__name__])


def test_clustering_treats_values_shared_by_over_ten_members_as_placeholders(spark):
    contacts = [
        {"member_id": member, "home_email": "ten@example.org"} for member in range(10)
    ] * 2
    contacts += [
        {"member_id": member, "cell_phone": "200-100-0100"} for member in range(20, 31)
    ]
    clusters_df = cluster_members(make_df(spark, contacts, CONTACTS.schema))
    assert bag(clusters_df) == bag(
        [(m, 0, 10) for m in range(10)] + [(m, m, 1) for m in range(20, 31)]
    )
