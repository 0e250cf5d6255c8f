"""People and exam profiles over hand-made rows (all invented)."""

import numpy as np

from tessera.operators import stats
from tessera.plans import profiles
from tessera.sources.tables import SCHEMAS


def person(age=30, education="Masters", occupation="Sales", race="A", sex="Male", hours=40, country="X", salary="<=50K"):
    return 1, age, education, occupation, race, sex, hours, country, salary


def measures(spark, people):
    got = profiles.people_measures(spark.createDataFrame(people, SCHEMAS["census_people"])).collect()
    return {(r.measure, r.detail): r.value for r in got}


def test_people_measures(spark):
    people = [person(), person(), person(age=50, salary=">50K"), person(education="?", hours=10, salary=">50K", race="?"),
              person(education="HS-grad", sex="Female", country="India", salary=">50K", occupation="Tech"),
              person(education="Bachelors", sex="Female", country="India", salary=">50K", occupation="Craft"),
              person(education="Bachelors", sex="Female", hours=10, country="?", race="B")]
    m = measures(spark, people)
    assert m == {("race_count", "A"): 4, ("race_count", "B"): 1, ("mean_age_men", None): 110 / 3,
                 ("bachelors_pct", None): 40.0, ("degree_rich_pct", None): 50.0, ("other_rich_pct", None): 100.0,
                 ("fewest_hours_rich_pct", None): 50.0, ("top_country_rich_pct", "India"): 100.0,
                 ("top_occupation_india", "Craft"): 1}


def test_measures_of_nobody(spark):
    assert measures(spark, []) == {(m, None): None for m in profiles.SINGLE_MEASURES}


def test_co_moments_match_numpy_far_from_zero(spark):
    # a spread of 1 around a billion: raw sums of squares would lose it
    x = np.random.default_rng(1).normal(size=(500, 3))
    x[:, 2] += x[:, 0]
    rows = [(1e9 + a, b, c * 1e-6, 7.0) for a, b, c in x.tolist()]
    df = spark.createDataFrame(rows + [(None, 1.0, 1.0, 1.0)], "a double, b double, c double, flat double")
    cols = ["a", "b", "c", "flat"]
    got = {(r.name, r.other): r.r for r in stats.co_moments(df, cols, df.groupBy().avg(*cols).toDF(*cols)).collect()}
    want = np.corrcoef(np.array(rows)[:, :3].T)
    assert len(got) == 6 and all(got["flat", c] is None for c in "abc")
    assert np.allclose([got["b", "a"], got["c", "a"], got["c", "b"]], [want[1, 0], want[2, 0], want[2, 1]], atol=1e-9)
