"""Mixing with columns of any name, and with targets that no rates can meet."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from carttrail.llm import mixing


def test_columns_of_any_name_are_carried(spark):
    names = ["doc_id", "text", "n_tokens", "p", "rate", "m", "doc", "carried", "copy"]
    docs = spark.createDataFrame([(1, "one two", *"abcdefg"), (2, None, *"abcdefg")], names)
    model = mixing.fit_domains(pd.DataFrame({"text": ["one two", "three"], "domain": ["x", "y"]}))
    mixed = mixing.repeated(mixing.mixing_rates(docs, model, {"x": 1.0}, carried=docs.columns))
    assert mixed.columns == ["doc_id", "text", "p", "m", "doc", "carried", "copy", "n_tokens", "posterior", "rate", "copies"]
    row = mixed.where("doc_id = 1").first()
    assert (row.text, row.p, row.n_tokens) == ("one two", "b", 2) and row.rate == pytest.approx(1)


def test_targets_out_of_reach_give_the_nearest_rates(spark):
    docs = spark.createDataFrame([(i, "same text") for i in range(10)], "doc_id long, text string")
    model = mixing.fit_domains(pd.DataFrame({"text": ["same text"] * 4, "domain": list("xyyy")}))
    with pytest.warns(UserWarning, match="no rates meet the targets"):
        rows = mixing.mixing_rates(docs, model, {"x": 0.9, "y": 0.1}).collect()
    assert len(rows) == 10 and all(np.isfinite(r.rate) and r.rate >= 0 for r in rows)
    assert len({round(r.rate, 9) for r in rows}) == 1
