"""Properties checked on generated inputs, each batch of examples in one Spark job."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinestat.functions.stats import rounded_mean
from cinestat.functions.text import split_on, tokens

WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
ALPHABET = WHITESPACE + "ab,.\"'/-Zé希望自由"
EXAMPLES = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_whitespace_set_has_29_code_points():
    assert len(WHITESPACE) == 29


@EXAMPLES
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=30))
def test_tokens_match_python_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: list(r.t) for r in df.select("i", tokens("s").alias("t")).collect()}
    assert got == {i: t.split() for i, t in enumerate(texts)}


@EXAMPLES
@given(st.lists(st.text(alphabet="ab/ ", max_size=12), min_size=1, max_size=30))
def test_tag_split_keeps_every_piece(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: list(r.t) for r in df.select("i", split_on("s", "/").alias("t")).collect()}
    assert got == {i: t.split("/") for i, t in enumerate(texts)}


@EXAMPLES
@given(st.lists(st.lists(st.integers(0, 100), min_size=1, max_size=12), min_size=1, max_size=20))
def test_rounded_mean_is_half_up_on_decimal_values(spark, groups):
    rows = [(g, k / 10) for g, values in enumerate(groups) for k in values]
    df = spark.createDataFrame(rows, "g int, x double").repartition(3)
    got = {r.g: r.m for r in df.groupBy("g").agg(rounded_mean("x").alias("m")).collect()}
    for g, values in enumerate(groups):
        exact = sum(Decimal(k) / 10 for k in values) / len(values)
        assert got[g] == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
