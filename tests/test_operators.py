"""Tests comparing generic operators with brute-force implementations on inputs with skewed keys, nulls and ties."""

import random
from collections import Counter
from itertools import combinations, permutations, product

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starmart.operators import graphs, joins, similarity, sizing
from starmart.operators.audit import check_keys
from starmart.operators.dimensions import Dimension
from starmart.operators.numbering import next_number, number_rows
from starmart.operators.pagerank import bipartite_pagerank
from starmart.operators.pairs import find_conflicting_pairs
from starmart.operators.quantiles import weighted_median
from starmart.operators.star import lookup_keys
from starmart.sources.scratch import materialize
from tests import brute_force
from tests.support import assert_same_rows, create_df, get_physical_plan, setting


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows, a third with key 0 and a sixth with a null key."""
    return spark.range(60_000, numPartitions=24).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 5000 END AS key"
    )


def test_rows_are_numbered_without_gaps_across_uneven_partitions(spark):
    duplicates = (
        spark.range(1000, numPartitions=10)
        .filter("id < 50 OR id >= 420")
        .select(F.lit("same").alias("value"))
    )
    numbered = number_rows(duplicates, "number", start=7)
    assert sorted(row.number for row in numbered.collect()) == list(range(7, 637))
    assert next_number(numbered, "number") == 637


def test_row_numbers_follow_sort_order_across_partitions(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered = number_rows(
            spark.range(5000).repartition(5), "number", order_by=[F.desc("id")]
        )
    assert len(numbered.inputFiles()) > 1
    assert numbered.filter("number != 5000 - id").isEmpty()


def test_row_numbers_are_stable_across_scans_of_nondeterministic_input(spark):
    numbered = number_rows(
        spark.range(500).selectExpr("reflect('java.util.UUID', 'randomUUID') AS value"),
        "number",
    )
    assert_same_rows(numbered, numbered.repartition(3))


def test_row_numbers_have_no_gaps_after_task_retries(spark):
    def fail_first_attempt(batches):
        yield next(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task is lost on purpose")
        yield from batches

    df = spark.range(60_000, numPartitions=3).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert_same_rows(number_rows(df, "number"), enumerate(range(60_000), 1))


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(
    spark, no_broadcast, skewed, how, match_nulls
):
    member_rows = [
        (0, "hot"),
        (0, "twice"),
        (None, "null"),
        (8, "cold"),
        (-1, "unused"),
    ]
    members = create_df(spark, member_rows, "key int, name string")
    salted = joins.lookup_join(skewed, members, ["key"], how, match_nulls=match_nulls)
    assert_same_rows(
        salted, joins.join_on(skewed, members, ["key"], how, match_nulls=match_nulls)
    )


def test_salted_lookup_spreads_hot_keys_across_partitions(spark, no_broadcast, skewed):
    assert {
        row.key for row in joins.HotKeys(skewed, ["key"]).of(["key"]).collect()
    } == {0, None}
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined = joins.lookup_join(
            skewed, spark.range(5000).selectExpr("id AS key", "id AS member"), ["key"]
        )
        sizes = Counter(
            row.task
            for row in joined.select(
                "member", F.spark_partition_id().alias("task")
            ).collect()
        )
    assert max(sizes.values()) < 60_000 / 4


@pytest.mark.parametrize(
    ("ours", "theirs"),
    [
        ("collate('Città', 'UNICODE_CI_AI')", "collate('citta', 'UNICODE_CI_AI')"),
        ("named_struct('high', 1L, 'low', 2L)", "named_struct('high', 1L, 'low', 2L)"),
        ("array('a', 'b')", "array('a', 'b')"),
        ("X'ff'", "X'ff'"),
        ("7", "7L"),
    ],
)
def test_salted_lookup_matches_hot_keys_of_any_type(spark, no_broadcast, ours, theirs):
    df = spark.range(5000).selectExpr(f"{ours} AS key")
    members = spark.range(1).selectExpr(f"{theirs} AS key")
    assert joins.lookup_join(df, members, ["key"], "inner").count() == 5000


def test_salted_lookup_does_not_drop_or_duplicate_rows_after_shuffle_output_loss(
    spark, no_broadcast, skewed
):
    members = spark.range(5000).selectExpr("id AS key", "id AS member")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        row_iterator = joins.lookup_join(skewed, members, ["key"]).toLocalIterator()
        first_row = next(row_iterator)
        spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
            spark.conf.get("spark.executor.id")
        )
        assert_same_rows(
            [first_row, *row_iterator], joins.join_on(skewed, members, ["key"], "left")
        )


def test_only_small_tables_can_be_broadcast(spark):
    assert sizing.can_broadcast(materialize(spark.range(10)))
    assert not sizing.can_broadcast(spark.range(10**12))


@pytest.mark.parametrize(
    ("rows", "is_shuffled"), [(10, False), (10**6, True), (10**12, False)]
)
def test_only_medium_sized_input_is_repartitioned(spark, rows, is_shuffled):
    assert (
        "Exchange"
        in get_physical_plan(
            sizing.repartition_small_scan(spark.range(rows, numPartitions=1))
        )
    ) == is_shuffled


def test_source_without_natural_key_maps_to_unknown_member(spark, no_broadcast):
    colours, shapes = (
        Dimension(name, f"{name}_key", name, unknown={}) for name in ("colour", "shape")
    )
    members = {
        colours: create_df(
            spark, [("red", 1), (None, 2)], "colour string, colour_key bigint"
        ),
        shapes: create_df(spark, [("oval", 5)], "shape string, shape_key bigint"),
    }
    both_keys_df = create_df(
        spark, [("red", "oval"), (None, "flat")], "colour string, shape string"
    )
    resolved = lookup_keys(
        [both_keys_df, create_df(spark, [("red",)] * 2, "colour string")], members
    )
    assert_same_rows(
        resolved.select("colour_key", "shape_key"), [(1, 5), (-1, -1), (1, -1), (1, -1)]
    )


def test_null_violates_primary_key_but_not_foreign_key(spark):
    parent, child = (
        create_df(spark, zip(keys), "key int")
        for keys in ([1, 2, 2, None], [1, 1, 2, 3, None])
    )
    expected_pk = [(1, 1, False), (2, 2, True), (None, 1, True)]
    expected_fk = [(1, 2, False), (2, 1, False), (3, 1, True), (None, 1, False)]
    for kind, expected in (("primary_key", expected_pk), ("foreign_key", expected_fk)):
        assert_same_rows(
            check_keys(parent, child, "key").filter(F.col("kind") == kind).drop("kind"),
            expected,
        )


def test_weighted_median_is_exact(spark):
    rng = random.Random(2)
    groups = {
        None: {5: 1},
        "even split": {1: 2, 9: 2},
        "one band": {10**9 + n: rng.randint(1, 3) for n in range(300)},
        "both signs": {
            rng.randint(-(10**6), 10**5): rng.randint(1, 9) for _ in range(2000)
        },
    }
    rows = [
        (key, value, weight)
        for key, weights in groups.items()
        for value, weight in weights.items()
    ]
    medians = weighted_median(
        create_df(spark, rows, "key string, value bigint, weight bigint"),
        "key",
        "value",
        "weight",
    )
    expected = []
    for key, weights in groups.items():
        values = sorted(Counter(weights).elements())
        median = values[(len(values) - 1) // 2]
        expected.append((key, median, len(values), values.index(median)))
    assert_same_rows(medians, expected)


def test_tiled_pair_generation_returns_all_pairs(spark):
    rows = [("large", n, 23) for n in range(23)] + [
        ("two", 1, 2),
        ("two", None, 2),
        ("one", 1, 1),
    ]
    pairs = find_conflicting_pairs(
        create_df(spark, rows, "key string, x int, n int"),
        "key",
        ["x"],
        "n",
        rows_per_tile=5,
    )
    expected = [(a[0], a[1], b[1]) for a, b in permutations(rows, 2) if a[0] == b[0]]
    assert_same_rows(pairs.select("key", "a_x", "b_x"), expected)


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    edges = create_df(
        spark, [*chain, *star, (2000, 2000), (3000, 3001), (3001, 3000)], "a int, b int"
    ).repartition(6)
    components = (
        graphs.connected_components(edges)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    assert_same_rows(
        components.drop("component"),
        [(0, 300, 301), (1000, 1199, 200), (2000, 2000, 1), (3000, 3001, 2)],
    )


def test_resolves_pointer_chains_and_detects_cycles(spark):
    chain = [(n, n + 1) for n in range(40)]
    cycles = [(50, 51), (51, 50), (52, 50), (60, 61), (61, 62), (62, 63), (63, 60)]
    pointers = create_df(
        spark, [*chain, *cycles, (70, 70), (71, 70)], "start int, target int"
    )
    expected = [(n, 40, 40 - n, False) for n in range(40)] + [
        (start, None, None, True) for start, _ in cycles
    ]
    assert_same_rows(
        graphs.resolve_pointer_chains(pointers),
        [*expected, (70, 70, 0, False), (71, 70, 1, False)],
    )


@pytest.mark.parametrize("iterations", [1, 4, 9])
def test_pagerank_with_high_degree_node_on_each_side(spark, no_broadcast, iterations):
    rng = random.Random(3)
    edges = Counter(
        (rng.choice(["", str(rng.randrange(30))]), rng.choice(["", str(n)]))
        for n in range(400)
    )
    df = create_df(
        spark,
        [(*edge, weight) for edge, weight in edges.items()],
        "unit string, contractor string, n bigint",
    )
    scores = bipartite_pagerank(df, ("unit", "contractor"), "n", iterations)
    assert_same_rows(scores, brute_force.pagerank(edges, iterations))


@pytest.mark.parametrize("crowded", [False, True])
def test_fuzzy_matching_finds_all_pairs_within_edit_distance_two(spark, crowded):
    rng = random.Random(4)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "è", "\N{GRINNING FACE}"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    originals = [
        "".join(rng.choices("abcdè ", k=rng.randrange(7, 30))) for _ in range(60)
    ]
    texts = {add_typos(text) for text in originals * 5}
    if crowded:
        texts |= {
            "".join(letters)
            for size in (1, 2, 3)
            for letters in product("abcde", repeat=size)
        }
        texts |= {"ditta" + "".join(rng.choices("0123456789", k=4)) for _ in range(400)}
    ranked = list(enumerate(rng.sample(sorted(texts), len(texts))))

    best_matches = similarity.find_best_fuzzy_matches(
        create_df(spark, ranked, "rank bigint, text string")
    )
    expected_best = {}
    for (rank, text), (other_rank, other_text) in product(ranked, ranked):
        if (
            other_rank < rank
            and rank not in expected_best
            and brute_force.is_within_edit_distance(text, other_text, 2)
        ):
            expected_best[rank] = other_rank
    assert_same_rows(best_matches.groupBy("rank").min("partner"), expected_best.items())

    pairs = similarity.find_all_fuzzy_matches(
        create_df(spark, ranked, "rank bigint, text string")
    )
    expected_pairs = [
        (rank, other_rank)
        for (other_rank, other_text), (rank, text) in combinations(ranked, 2)
        if brute_force.is_within_edit_distance(text, other_text, 2)
    ]
    assert_same_rows(pairs.distinct(), expected_pairs)


def test_reordered_word_match_requires_equal_word_counts(spark):
    texts = create_df(
        spark,
        enumerate(["a b", "b  a", "a b a", "a a b", "a\tb"]),
        "rank bigint, text string",
    )
    assert_same_rows(similarity.match_reordered_words(texts), [(1, 0), (3, 2)])
