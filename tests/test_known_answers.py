"""The operators on the shared tables against known result sizes: distinct
keys and total count for tab words over part columns, space words over the
lines of documents, rows per part size and rows per lineitem order key."""

import os

import pytest
from pyspark.sql import functions as F

from keytally.functions.text import SPACE, TAB, text_lines
from keytally.operators.aggregate import count_by_key, word_counts
from keytally.plans.data import load

# (distinct keys, sum of counts) per scale.
KNOWN = {
    "sf0.001": {"tab": (93, 600), "space": (27782, 79047), "size": (50, 200), "orderkey": (1473, 6000)},
    "sf0.01": {"tab": (95, 6000), "space": (93796, 390171), "size": (50, 2000), "orderkey": (14743, 60000)},
}


def shape(df, value="cnt"):
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("s")).first()
    return r.n, r.s


@pytest.mark.parametrize("scale", sorted(KNOWN))
def test_known_sizes(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    known = KNOWN[scale]
    part = load(spark, data_dir, "part")
    tab_lines = part.select(F.concat_ws("\t", "p_name", "p_brand", "p_type").alias("line"))
    assert shape(word_counts(tab_lines, "line", TAB)) == known["tab"]
    docs = load(spark, data_dir, "documents").select(F.explode(text_lines("text")).alias("line"))
    assert shape(word_counts(docs, "line", SPACE)) == known["space"]
    assert shape(count_by_key(part, "p_size")) == known["size"]
    assert shape(count_by_key(load(spark, data_dir, "lineitem"), "l_orderkey")) == known["orderkey"]
