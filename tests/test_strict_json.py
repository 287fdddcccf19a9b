"""What counts as a message: one JSON object, with text only where text belongs.  All messages are made up."""

from pyspark.sql import functions as F

from pagestream.operators import ingest


def test_clean_messages(spark):
    good = '{"domain":"a","created_at":"t","page_id":1,"page_title":%s,"user_id":2,"user_is_bot":%s}'
    long_text = '"' + "x" * 21_000_000 + '"'
    cases = [
        (good % ('"T"', "true"), ("T", "true"), True), (good % ("7", "1"), (None, None), True), (good % ('{"a":[1]}', '"yes"'), (None, "yes"), True),
        (good % ('"T"', "true") + " junk", (None, None), False), (good % ("NaN", "true"), (None, None), False),
        (good % ('"T"', "true") + "],[{}", (None, None), False), ('[{"page_title":"T"}]', (None, None), False),
        ('{"x":[{"y":1}],"x":2,"page_title":"T"}', ("T", None), True), ('{"x":%s,"page_title":"T"}' % ("9" * 5000), ("T", None), True),
        ('{"x":%s1%s,"page_title":"T"}' % ("[" * 3000, "]" * 3000), ("T", None), True), ("null", (None, None), False), ("", (None, None), False),
        (good % (long_text, "false"), (long_text[1:-1], "false"), True),
    ]
    df = spark.createDataFrame([(i, bytearray(c[0], "utf-8")) for i, c in enumerate(cases)], "i int, value binary")
    parsed = ingest.parse_clean(df, keep=["i"]).select("i", "page_title", "user_is_bot", ingest.is_json_object(F.col("raw")).alias("ok"))
    for r in parsed.collect():
        assert ((r.page_title, r.user_is_bot), r.ok) == cases[r.i][1:], cases[r.i][0][:100]
