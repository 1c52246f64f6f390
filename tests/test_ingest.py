import json

import duckdb
import pytest
from pyspark.sql import functions as F
from tweetlab.sources import json_lines as jl

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85"


def classify(value):
    s = value.strip()
    if not s:
        return "blank", None
    try:
        obj = json.loads(s)
    except ValueError:
        return "invalid_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    return "good", obj


def lines(folder):
    return duckdb.sql(f"SELECT file_name, line_no, value FROM '{folder}/tweet_lines.parquet'").fetchall()


def as_str(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v) if isinstance(v, (dict, list)) else str(v).lower() if isinstance(v, bool) else str(v)


def items(obj, key, field):
    ent = obj.get("entities")
    lst = ent.get(key) if isinstance(ent, dict) else None
    if not isinstance(lst, list):
        return []
    return [x[field] for x in lst if isinstance(x, dict) and isinstance(x.get(field), str)]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_strict_json_agrees_with_python(spark):
    """The texts are corrupted on purpose."""
    texts = ['{"a":1}', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1} junk}', '{"a":1,"a":2}', '{"a":1},{"b":2}', '[1],[2]', '[]',
             '{"a":"]"}', "{'a':1}", '"x"', '1', '1 2', 'null', '{"a":1}]', '', '{"a":', '{"a":"é\\u00e9"}', '1,2', '],[']

    def valid(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    rows = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_name string, line_no long, value string")
    parsed = {r.line_no: (r.ok, r.reason) for r in jl.parse_lines(rows).select(
        "line_no", "reason", jl.strict_json(F.col("value")).isNotNull().alias("ok")).collect()}
    for i, t in enumerate(texts):
        assert parsed[i][0] == valid(t), t
        assert (parsed[i][1] == jl.GOOD) == (valid(t) and isinstance(json.loads(t), dict)), t
