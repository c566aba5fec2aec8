from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from ledgerline.operators.similarity import padded_key, similar_pairs


def _brute(names, floor, blocks):
    def grams(s):
        k = "  " + s + " "
        return {k[i:i + 3] for i in range(len(k) - 2)}
    out = set()
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if i < j and blocks[i] == blocks[j]:
                ga, gb = grams(a), grams(b)
                if len(ga & gb) >= floor * len(ga | gb):
                    out.add((i, j))
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="abcde ", min_size=1, max_size=8), min_size=2, max_size=25),
       st.sampled_from([0.3, 0.55, 0.8]))
def test_prefix_filter_equals_brute_force(spark, names, floor):
    blocks = [len(n) % 2 for n in names]
    df = spark.createDataFrame([(i, n, b) for i, (n, b) in enumerate(zip(names, blocks))], "_id long, n string, b int")
    df = df.select("_id", "b", padded_key(F.col("n")).alias("_key"))
    got = {(r.left_id, r.right_id) for r in similar_pairs(df, None, floor, ["b"]).collect()}
    assert got == _brute(names, floor, blocks)
