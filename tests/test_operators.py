"""Test the generic operators against brute-force results on inputs with ties, star and path graphs, and skew."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, combinations

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, hll_sketch_agg, lit

from ordermill.operators import baskets
from ordermill.operators.components import aggregate_by_component
from ordermill.operators.joins import lookup
from ordermill.operators.ranking import running_total, top_k, with_quantile_scores
from ordermill.operators.sampling import stratified_sample
from ordermill.operators.series import fill_gaps, estimate_rolling_distinct
from ordermill.operators.similarity import FEW_TARGETS, SHORT_TEXT_LENGTH, fuzzy_join
from tests.support import to_multiset, make_df


@pytest.fixture(scope="module")
def scattering_spark(spark):
    """Return a session with AQE partition coalescing disabled, to mimic the partitioning of large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, how):
    keys = [
        (0, ""),
        (-1, "a"),
        (2**63 - 1, "a"),
        (-(2**63), "b"),
        (None, "a"),
        (5, None),
    ]
    fact_df = make_df(spark, "n bigint, t string", [*keys, *keys, (9, "z")])
    dim_df = make_df(
        spark,
        "n bigint, t string, v int",
        [(*key, v) for v, key in enumerate(keys + keys[:2])],
    )
    assert to_multiset(lookup(fact_df, dim_df, ["n", "t"], how)) == to_multiset(
        fact_df.join(dim_df, ["n", "t"], how)
    )


def test_top_k_per_group_and_overall(spark):
    df = make_df(spark, "g string, v int", [("a", 1), ("a", 3), ("a", 2), (None, 9)])
    assert to_multiset(top_k(df, [desc("v")], 2, "rank", by=["g"])) == to_multiset(
        [("a", 3, 1), ("a", 2, 2), (None, 9, 1)]
    )
    assert to_multiset(top_k(df, ["v"], 1, "rank")) == to_multiset([("a", 1, 1)])


def test_running_total_accumulates_across_range_partitions(scattering_spark):
    rng = random.Random(0)
    sizes = {"hot": 500, "x": 7, None: 40}
    amounts = {
        group: [rng.randint(-5, 9) for _ in range(size)]
        for group, size in sizes.items()
    }
    rows = [
        (group, pos, amount)
        for group, values in amounts.items()
        for pos, amount in enumerate(values)
    ]
    result_df = running_total(
        make_df(scattering_spark, "g string, at int, v int", rows),
        ["at"],
        "v",
        by=["g"],
    )
    expected = [
        (g, pos, cumsum, sum(vs))
        for g, vs in amounts.items()
        for pos, cumsum in enumerate(accumulate(vs))
    ]
    assert to_multiset(result_df.drop("v")) == to_multiset(expected)


def test_quantile_scores_are_exact_and_equal_for_ties(scattering_spark):
    rng = random.Random(0)
    values = [
        rng.choice([7, rng.randrange(300), rng.randrange(300)]) for _ in range(503)
    ]
    scored_df = with_quantile_scores(
        make_df(scattering_spark, "v int", zip(values)), {"score": col("v")}, 5
    )
    assert to_multiset(scored_df) == to_multiset(
        (v, 1 + 5 * sum(other < v for other in values) // len(values)) for v in values
    )


def test_gaps_are_filled_with_zeros(spark):
    series_df = make_df(
        spark, "g string, at int, v bigint", [("a", 1, 5), ("a", 3, None), ("b", 4, 2)]
    )
    filled_df = fill_gaps(series_df, "at", by=["g"], until=lit(4))
    assert to_multiset(filled_df) == to_multiset(
        [("a", 1, 5), ("a", 2, 0), ("a", 3, 0), ("a", 4, 0), ("b", 4, 2)]
    )


def test_rolling_distinct_window_boundaries(spark):
    rng = random.Random(0)
    visits = [
        (
            date(1969, 11, 1) + timedelta(rng.randrange(150)),
            rng.choice([None, *range(60)]),
        )
        for _ in range(130)
    ]
    sketches_df = (
        make_df(spark, "day date, who bigint", visits)
        .groupBy("day")
        .agg(hll_sketch_agg("who", 14).alias("s"))
    )
    windows = {"one": 1, "week": 7, "month": 30}

    def count_distinct_visitors(day, window_days):
        return len(
            {
                visitor
                for visit_day, visitor in visits
                if visitor is not None and 0 <= (day - visit_day).days < window_days
            }
        )

    expected = [
        (
            day,
            *[
                count_distinct_visitors(day, window_days)
                for window_days in windows.values()
            ],
        )
        for day in {day for day, _ in visits}
    ]
    assert to_multiset(
        estimate_rolling_distinct(sketches_df, "day", "s", windows)
    ) == to_multiset(expected)


def test_stratified_sample_has_exact_size_and_is_deterministic(spark):
    rows = [("big", n % 40) for n in range(100)] + [(None, 1), (None, 1), (None, None)]
    population_df = make_df(spark, "g string, v int", rows)
    sample = stratified_sample(population_df, ["g"], 5, seed=1).collect()
    expected_numbering = [("big", n, 100) for n in range(1, 6)] + [
        (None, n, 3) for n in range(1, 4)
    ]
    assert to_multiset(
        (row.g, row.sample_no, row.group_rows) for row in sample
    ) == to_multiset(expected_numbering)
    assert to_multiset((row.g, row.v) for row in sample) <= to_multiset(rows)
    assert to_multiset(
        stratified_sample(population_df.repartition(3), ["g"], 5, seed=1)
    ) == to_multiset(sample)
    assert to_multiset(
        stratified_sample(population_df, ["g"], 5, seed=2)
    ) != to_multiset(sample)


def test_stratified_sample_is_uniform_with_duplicate_rows(spark):
    n_groups = 4000
    rows = [
        (group, value)
        for group in range(n_groups)
        for value in (0, 0, 0, 0, 0, 0, 1, 1, 2, 3)
    ]
    sample_counts = (
        stratified_sample(make_df(spark, "g int, v int", rows), ["g"], 3, seed=0)
        .groupBy("v")
        .count()
        .collect()
    )
    proportions = {value: count / (3 * n_groups) for value, count in sample_counts}
    assert proportions == pytest.approx({0: 0.6, 1: 0.2, 2: 0.1, 3: 0.1}, abs=0.015)


@pytest.mark.parametrize("session", ["spark", "scattering_spark"])
def test_connected_components_of_path_star_and_isolated_nodes(request, session):
    spark = request.getfixturevalue(session)
    path = random.Random(0).sample(range(100, 1000), 150)
    star = [2**63 - 1, *range(2000, 2300)]
    components = [path, star, [-5, 6, 7], [8], [9]]
    edges = [*zip(path, path[1:]), *[(leaf, star[0]) for leaf in star]]
    edges += [(6, -5), (6, 7), (7, -5), (7, 6), (8, 8), (9, None)]
    nodes_df = make_df(
        spark, "id bigint", [(node,) for component in components for node in component]
    )
    result_df = aggregate_by_component(
        nodes_df,
        "id",
        make_df(spark, "x bigint, y bigint", edges),
        F.min("id"),
        F.count("*"),
    )
    assert to_multiset(result_df) == to_multiset(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (source_char != target_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_distance", [1, 2])
def test_near_matches_miss_no_pair_at_any_length(spark, max_distance):
    rng = random.Random(max_distance)

    def add_typos(word):
        for _ in range(rng.randrange(3)):
            pos = rng.choice([0, len(word), rng.randrange(len(word) + 1)])
            word = (
                word[:pos]
                + rng.choice(["", "a", "b", "c"])
                + word[pos + rng.randrange(2) :]
            )
        return word

    lengths = [1, 3, 8, *range(SHORT_TEXT_LENGTH - 2, SHORT_TEXT_LENGTH + 4), 50]
    words = ["".join(rng.choices("abc", k=length)) for length in lengths]
    variants = sorted({add_typos(word) for word in words for _ in range(20)})
    rows = [("crowded", word) for word in variants] + [
        ("sparse", word) for word in variants[:FEW_TARGETS]
    ]
    texts_df = make_df(
        spark, "block string, text string", [*rows, (None, "a"), ("crowded", None)]
    )
    pairs = [
        (b, x, y, edit_distance(x, y))
        for b, x in rows
        for c, y in rows
        if b == c and abs(len(x) - len(y)) < 3
    ]
    matches_df = fuzzy_join(texts_df, texts_df, ["block"], "text", max_distance)
    assert to_multiset(matches_df) == to_multiset(
        pair for pair in pairs if pair[-1] <= max_distance
    )


def test_near_matches_among_very_many_long_texts_that_share_their_beginning(spark):
    rng = random.Random(0)
    suffix_lengths = [6] * 900 + [4, 5, 7, 8, 9] * 40
    addresses = sorted(
        {
            "harbourviewtowerflat" + "".join(rng.choices("123456", k=length))
            for length in suffix_lengths
        }
    )
    texts_df = make_df(
        spark, "block int, text string", [(1, address) for address in addresses]
    )
    reference_sql = "SELECT 1, x, y, levenshtein(x, y) AS edits FROM unnest($1) a(x), unnest($1) b(y) WHERE edits <= 2"
    assert to_multiset(
        fuzzy_join(texts_df, texts_df, ["block"], "text", 2)
    ) == to_multiset(duckdb.execute(reference_sql, [addresses]).fetchall())


def test_fuzzy_join_signatures_find_same_pairs_as_prefilter(spark, monkeypatch):
    monkeypatch.setattr("ordermill.operators.similarity.FEW_TARGETS", 0)
    for max_distance in (1, 2):
        test_near_matches_miss_no_pair_at_any_length(spark, max_distance)
    test_near_matches_among_very_many_long_texts_that_share_their_beginning(spark)


@pytest.mark.parametrize(("n_texts", "is_signed"), [(300, False), (3000, True)])
def test_fuzzy_join_uses_signatures_only_for_large_blocks(
    spark, monkeypatch, n_texts, is_signed
):
    monkeypatch.setattr(
        "ordermill.operators.similarity._signatures",
        lambda *_: array().cast("array<bigint>"),
    )
    texts_df = spark.range(n_texts).selectExpr(
        "1 AS block", "left(md5(string(id)), 14) AS text"
    )
    assert fuzzy_join(texts_df, texts_df, ["block"], "text", 2).count() == (
        0 if is_signed else n_texts
    )


def test_fuzzy_join_prefilter_handles_empty_and_non_ascii_texts(spark):
    words = ["", "a", "é", "ab", "😀😁", "😀b", "straße", "strasse", "東京都", "京都"]
    texts_df = make_df(spark, "block int, text string", [(1, word) for word in words])
    pairs = [(1, x, y, edit_distance(x, y)) for x in words for y in words]
    assert to_multiset(
        fuzzy_join(texts_df, texts_df, ["block"], "text", 2)
    ) == to_multiset(pair for pair in pairs if pair[-1] <= 2)


def make_baskets(spark, basket_items):
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    return baskets.Baskets.of(make_df(spark, "basket bigint, item bigint", rows))


@pytest.mark.parametrize("min_count", [1, 3])
def test_frequent_pairs_are_exact_for_chunked_and_oversized_baskets(spark, min_count):
    rng = random.Random(0)
    sizes = [
        300,
        250,
        200,
        140,
        baskets.CHUNK_SIZE + 1,
        baskets.CHUNK_SIZE,
        *[rng.randint(1, 9) for _ in range(200)],
    ]
    basket_items = [sorted(rng.sample(range(-10, 320), size)) for size in sizes]
    input_baskets = make_baskets(spark, basket_items)
    counts = Counter(pair for items in basket_items for pair in combinations(items, 2))
    pairs_df = baskets.frequent_pairs(
        input_baskets, baskets.frequent_items(input_baskets, min_count), min_count
    )
    assert to_multiset(pairs_df) == to_multiset(
        (*pair, count) for pair, count in counts.items() if count >= min_count
    )


def test_frequent_itemsets_of_all_sizes_count_oversized_basket(spark):
    rng = random.Random(0)
    basket_items = [
        set(rng.sample(range(-2, 9), rng.randint(1, 8))) for _ in range(60)
    ] + [set(range(-2, 5000))]
    candidates = [
        items for size in range(1, 10) for items in combinations(range(-2, 9), size)
    ]
    counts = [
        (items, sum(basket.issuperset(items) for basket in basket_items))
        for items in candidates
    ]
    expected = [(items, count) for items, count in counts if count >= 5]
    assert max(len(items) for items, _ in expected) >= 5
    assert to_multiset(
        baskets.frequent_itemsets(make_baskets(spark, basket_items), 5)
    ) == to_multiset(expected)
