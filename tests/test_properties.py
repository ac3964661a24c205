"""Round trips hold for generated text, not only for the rows in the tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.text import folder_key, from_folder_key
from ferry.sources.export import DEFAULT_NULL_MARKER, read_csv, write_csv
from ferry.workspace import run_folder

# Any text without lone surrogates (which UTF-8 cannot hold), biased towards
# the characters CSV and folder names treat specially.
TRICKY = st.sampled_from(['"', ",", "\n", "\r", "\t", " ", "\\", "~", "=", "/", "\xa0", "é", "N", "%"])
TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.one_of(TRICKY, st.characters(blacklist_categories=("Cs",))), max_size=12),
)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(values=st.lists(TEXT, min_size=1, max_size=40))
def test_folder_key_round_trip(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    back = df.select("i", from_folder_key(folder_key(F.col("v"))).alias("v")).orderBy("i").collect()
    assert [r.v for r in back] == values


@SLOW
@given(values=st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=40))
def test_lossless_csv_round_trip(spark, values):
    rows = [(i, a, b) for i, (a, b) in enumerate(values) if DEFAULT_NULL_MARKER not in (a, b)]
    schema = T.StructType(
        [T.StructField("i", T.IntegerType()), T.StructField("a", T.StringType()), T.StructField("b", T.StringType())]
    )
    df = spark.createDataFrame(rows, schema)
    out = run_folder(spark, "prop")
    write_csv(df, out, lossless=True)
    back = read_csv(spark, out, schema, lossless=True)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
