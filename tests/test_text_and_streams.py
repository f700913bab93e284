"""Text extraction, tokenisers, log parsing, windows and stream restarts."""

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from helpers import rows_of
from lakeforge.functions.logs import parse_access_log
from lakeforge.plans import invoices, text
from lakeforge.sources import schemas


def test_word_count_modes(spark):
    # Made-up lines with odd whitespace (a no-break space between "Cat" and
    # "sat."), punctuation, accents and a NULL.
    df = spark.createDataFrame([("The cat.  the Cat sat. Été 42 ",), (None,), ("",)], "text STRING")
    ws = dict(rows_of(text.word_count(df, "text", "whitespace")))
    assert ws == {"The": 1, "cat.": 1, "the": 1, "Cat": 1, "sat.": 1, "Été": 1, "42": 1}
    words = dict(rows_of(text.word_count(df, "text", "word")))
    assert words == {"the": 2, "cat": 2, "sat": 1, "été": 1, "42": 1}
    prefix = dict(rows_of(text.word_count(df, "text", "prefix")))
    assert prefix == {"the": 2, "cat": 2}
    sent = dict(rows_of(text.word_count(df, "text", "sentence")))
    assert sent == {"the": 2, "cat": 1, "cat sat": 1, "été": 1}


def test_access_log_both_offsets_and_garbage(spark):
    # Made-up log lines.
    lines = ['10.0.0.1 - - [05/Feb/2019:01:28:07 -0500] "GET /a HTTP/1.0" 200 123',
             'host.x - - [05/Feb/2019:01:28:07 +0000] "POST /b" 404 -',
             'garbage line']
    df = spark.createDataFrame([(l,) for l in lines], "value STRING")
    out = df.select(*parse_access_log("value")).collect()
    assert tuple(out[0]) == ("10.0.0.1", "05/Feb/2019:01:28:07 -0500", "GET", "/a", "HTTP/1.0", 200, 123)
    assert tuple(out[1]) == ("host.x", "05/Feb/2019:01:28:07 +0000", "POST", "/b", "", 404, None)
    assert tuple(out[2]) == ("", "", "", "", "", None, None)


def _trade(t, typ, amt, offset):
    return ("ABX", '{"CreatedTime":"2019-02-05 %s:00","Type":"%s","Amount":%s,"BrokerCode":"ABX"}' % (t, typ, amt),
            "trades", 0, offset, datetime(2019, 2, 5, 12, 0, offset))


TRADES = [[("10:05", "BUY", 500), ("10:12", "BUY", 300)], [("10:20", "BUY", 600), ("10:40", "BUY", 900)],
          [("10:48", "SELL", 500), ("10:25", "SELL", 400)]]


def test_encode_messages_round_trip(spark, sf0001):
    inv = spark.read.parquet(f"{sf0001}/invoices.parquet")
    enc = invoices.encode_messages(inv)
    back = enc.select(F.from_json("value", schemas.INVOICE).alias("r")).select("r.*")
    assert rows_of(back) == rows_of(inv.select(*back.columns))
