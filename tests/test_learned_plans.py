"""Waiting times and review themes, learned from made-up customers and reviews whose answer is known."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np

from quarry.plans import themes, waiting
from quarry.sources.tables import PIZZA_ORDERS_SCHEMA
from tests.test_customer_and_fleet_plans import order, save

T = dt.datetime


def test_known_coefficients_are_recovered(spark):
    draw, rows = random.Random(8), []
    for n in range(4000):
        x, y = draw.uniform(0, 2), draw.uniform(0, 3)
        days = math.exp(1.5 - 0.8 * x + 0.5 * y) * draw.expovariate(1) ** 0.7
        seen = draw.uniform(1, 40)
        rows.append((n, float(days <= seen), min(days, seen), x, y, 0.0, 0.0))
    frame = spark.createDataFrame(rows, "customer_id long, ended double, days double, orders double, usual_wait double, first_order double, waited double")
    model = waiting.fit_waits(frame)
    effects = dict(waiting.factor_effects(model, spark).collect())
    assert abs(math.log(effects["orders"]) + 0.8) < 0.08 and abs(math.log(effects["usual_wait"]) - 0.5) < 0.08
    assert abs(model.stages[-1].scale - 0.7) < 0.05


def test_waits_end_with_the_next_order_or_the_known_past(spark):
    rows = [order(1, 1, T(2024, 1, 1)), order(1, 1, T(2024, 1, 1)), order(2, 1, T(2024, 1, 11)), order(3, 1, T(2024, 1, 31)),
            order(4, 1, T(2024, 12, 1)), order(5, None, T(2024, 1, 1)), order(6, 2, None), order(7, 3, T(2024, 9, 30))]
    found = sorted(tuple(row) for row in waiting.waits(spark.createDataFrame(rows, PIZZA_ORDERS_SCHEMA)).collect())
    assert [(row[0], row[1], round(row[2], 6)) for row in found] == [(1, 0.0, 244.0), (1, 1.0, 10.0), (1, 1.0, 20.0), (3, 0.0, 1.0)]
    assert [round(math.exp(row[4]), 6) for row in found if row[5] == 0] == [15.0, 10.0]


def test_the_rest_of_a_wait_is_looked_at_again(spark):
    rows = spark.createDataFrame([(1, 45.0, 1.0), (2, 0.001, 0.0)], "customer_id long, days double, ended double")
    found = sorted((row["customer_id"], row["days"], round(math.expm1(row["waited"]), 6)) for row in waiting.rests(rows).collect())
    assert found == [(1, 5.0, 40.0), (1, 15.0, 30.0), (1, 25.0, 20.0), (1, 35.0, 10.0), (1, 45.0, 0.0), (2, 0.001, 0.0)]


def test_waits_without_a_second_order_are_unknown(spark, scratch):
    save(spark, scratch, "pizza_orders", [order(1, 1, T(2024, 1, 1)), order(2, 1, T(2024, 11, 1)), order(3, 2, T(2024, 2, 1))], PIZZA_ORDERS_SCHEMA)
    assert sorted(tuple(row) for row in waiting.next_order_wait(spark, scratch).collect()) == [(1, None), (2, None)]


def test_digamma():
    known = {0.1: -10.4237549404, 0.5: -1.9635100260, 1.0: -0.5772156649, 10.0: 2.2517525890, 1e6: 13.8155100580}
    found = np.log(themes.exp_digamma(np.array(list(known))))
    assert np.abs(found - list(known.values())).max() < 1e-5


def test_each_pass_shares_out_every_word_of_every_review(spark):
    # Invented reviews; one is longer than the words that are worked on at once.
    bags = [["crust", "slow"], ["crust", "crust", "warm"], ["slow"], [f"w{n}" for n in range(themes.TOGETHER + 5)], ["warm", "slow"]] * 3
    model = themes.fit_themes(spark.createDataFrame([(bag,) for bag in bags], "bag array<string>"), passes=2)
    shared = dict(zip(model.vocabulary, (model.strengths - themes.PRIOR).sum(axis=1)))
    for word, uses, reviews in (("crust", 9, 6), ("slow", 9, 9), ("warm", 6, 6), ("w7", 3, 3)):
        assert math.isclose(shared[word], uses * math.log(16 / (reviews + 1)), rel_tol=1e-6)
    asked = spark.createDataFrame([(["unheard"],), (["slow"],)], "bag array<string>")
    weights = {row["bag"][0]: row["weight"] for row in themes.strongest_theme(model, asked).collect()}
    assert math.isclose(weights["unheard"], 1 / themes.THEMES) and weights["slow"] > 1 / themes.THEMES


def test_planted_themes_are_found(spark, scratch):
    draw, rows = random.Random(9), []

    def stock(name: str, size: int) -> list[str]:
        return [name + "".join(draw.choices("bdfgklmnprst", k=5)) for _ in range(size)]

    common, own = stock("c", 40), [stock(letter, 40) for letter in "vwxyz"]
    for n in range(600):
        words = draw.choices(common, k=12) + draw.choices(own[n % 5], k=12)
        draw.shuffle(words)
        rows.append((n, " ".join(words), 3))
    rows += [(1000, None, 1), (1001, " 12 ?!", 1), (1002, rows[0][1].upper().replace(" ", "  "), None),
             (1003, " ".join(sorted(rows[0][1].split())), 2), (1004, "unheard", 2)]
    save(spark, scratch, "pizza_reviews", rows, "review_id long, review_text string, rating int")
    found = {row["review_id"]: (row["theme"], row["weight"]) for row in themes.review_themes(spark, scratch).collect()}
    assert len(found) == len(rows)
    assert found[1000] == found[1001] == (None, None)
    assert found[0] == found[1002] == found[1003]
    assert all(0 <= theme < 10 and 0 < weight <= 1 for theme, weight in found.values() if theme is not None)
    groups = Counter((found[n][0], n % 5) for n in range(600))
    largest = {theme: max(range(5), key=lambda group: groups[theme, group]) for theme in range(10)}
    assert sum(largest[found[n][0]] == n % 5 for n in range(600)) >= 540
