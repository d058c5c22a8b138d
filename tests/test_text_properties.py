"""Property tests: the text parsers agree with their plain-Python definitions on generated text."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from partylake.functions.text import bracket_sections, key_value_pairs
from tests import brute as B

# Made-up remark text: bracketed headings, key=value pairs, braces, blanks and non-ASCII letters.
pieces = st.sampled_from(["[", "]", "[SRC A]", "[ B ]", "k=v", "x={a, b}", "y=", "=z", "{", "}", " ", "\n",
                          "text", "Ünï", "a_1=Zz9", ";", "key={}", "[]"])
texts = st.lists(pieces, max_size=12).map("".join)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=8))
def test_parsers_match_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    rows = df.select("i", bracket_sections(F.col("t")).alias("s"), key_value_pairs(F.col("t")).alias("p")).collect()
    for r in sorted(rows):
        text = batch[r["i"]]
        assert [(x["section_key"], list(x["section_values"])) for x in r["s"]] == B.sections(text)
        assert dict(r["p"]) == B.pairs(text)
