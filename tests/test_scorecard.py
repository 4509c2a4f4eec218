import math
import random

from triagekit.operators import scorecard
from triagekit.sources.sinks import read_stored


def test_selection_keeps_what_predicts_and_unseen_values_add_nothing(spark):
    r = random.Random(1)
    rows = []
    for _ in range(3000):  # made up for the test: g and x decide, noise does not
        g, x = r.choice(["a", "b", None]), r.choice([None, r.uniform(0, 10)])
        odds = {"a": -1.5, "b": 1.0, None: 0.0}[g] + (0 if x is None else (x > 5) * 2 - 1)
        rows.append((g, x, r.choice("pq"), "Y" if r.random() < 1 / (1 + math.exp(-odds)) else "N"))
    df = spark.createDataFrame(rows, "g string, x double, noise string, rapid string")
    model = scorecard.learn_scorecard(df, ["x"], ["g", "noise"], "rapid")
    assert {x.variable for x in model.collect()} - {"noise"} == {"base", "g", "x"}
    base = model.where("variable = 'base'").first()
    values = spark.createDataFrame([("new", 3.0, "p"), (None, None, "p"), ("b", 1e9, "p")], "g string, x double, noise string")
    unseen, missing, high = scorecard.apply_scorecard(values, model).collect()
    part = {(x.variable, x.bin): x.logit for x in model.where("variable <> 'noise'").collect()}
    assert abs(missing.logit - base.logit - part["g", "missing"] - part["x", "missing"]) < 0.1
    assert high.logit > base.logit + 1 and unseen.logit < base.logit
