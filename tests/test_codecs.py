from pyspark.sql import functions as F
from signinwin.functions.jsonrec import check_login_line, classify_line, decode_login_value

LOGIN_REGISTRY = [(1, "login-value", 1, "{}"), (5, "audit-value", 1, "{}")]


def test_line_reasons():
    # made-up landing lines for the test, most of them malformed on purpose
    ok = '{"username":"a","ipadress":"b","loginattempt":1,"timestamp":"t"}'
    assert classify_line(ok) == (None, "a", "b", 1, "t")
    assert classify_line("\ufeff  " + ok + "  ")[0] is None
    assert classify_line('{"username":"\\u003c","ipadress":"b","loginattempt":-3,"timestamp":"t","x":{"y":[1]}}') \
        == (None, "<", "b", -3, "t")
    reasons = {
        "": "blank", "   ": "blank", ok[:-1]: "not_json", ok + " " + ok: "not_json",
        ok.replace("}", ",}"): "not_json", "// note": "not_json", "[]": "not_object", "{}": "missing_field",
        ok.replace('"timestamp":"t"', '"timestamp":null'): "missing_field",
        ok.replace('"loginattempt":1', '"loginattempt":"1"'): "bad_type",
        ok.replace('"loginattempt":1', '"loginattempt":1.0'): "bad_type",
        ok.replace('"loginattempt":1', '"loginattempt":2147483648'): "bad_type",
        ok.replace('"loginattempt":1', '"loginattempt":true'): "bad_type",
        ok.replace('"username":"a"', '"username":5'): "bad_type",
        ok.replace('"loginattempt":1', '"loginattempt":NaN'): "not_json",
    }
    for line, reason in reasons.items():
        assert classify_line(line)[0] == reason, line


# Made-up hostile lines and values.
def test_hostile_lines_are_rejected_not_fatal(spark):
    good = '"ipadress":"a","timestamp":"t"'
    lines = ['{"username":"\\ud83d","loginattempt":1,%s}' % good, "[" * 100_000, '{"username":"u","loginattempt":%s,%s}' % (
        "9" * 5000, good), '{"username":"u","loginattempt":1,%s}' % good]
    df = spark.createDataFrame([(x,) for x in lines], "line STRING")
    assert [r[0] for r in df.select(check_login_line("line")["reason"]).collect()] == ["bad_type", "not_json", "bad_type", None]


def test_window_values_are_one_object_with_typed_fields(spark):
    values = ['{"username":"u","loginattempt":7} x', '{"username":"u"} {"username":"v"}', '{"username":5,"loginattempt":"7"}',
              ' {"username":"u","loginattempt":7} ', "[]", None]
    df = spark.createDataFrame([(x,) for x in values], "value STRING")
    cols = decode_login_value(F.col("value"))
    rows = [tuple(r) for r in df.select(*[cols[c] for c in ("is_corrupt", "value_username", "loginattempt")]).collect()]
    assert rows == [(True, None, None), (True, None, None), (False, None, 0), (False, "u", 7), (True, None, None),
                    (False, None, None)]


def test_only_a_single_json_object_is_a_window_value(spark):
    # Made-up values: an object with white space around it, and objects with something after them.
    good = '{"username":"u","loginattempt":7}'
    right = [good, good + "\n", "\t" + good + " \r\n", "{}", '{"username":"]}"}']
    wrong = [good + x for x in ("]", "}", "] x}", "]}", ",", ",1", ',"a":1', ',"a":{}', "x", "],[{}", "} {")] + [
        "", " ", "7", "null", "[1]", good[:-1], "x" + good]
    df = spark.createDataFrame([(x,) for x in right + wrong], "value STRING")
    rows = df.select(decode_login_value(F.col("value"))["is_corrupt"]).collect()
    assert [r[0] for r in rows] == [False] * len(right) + [True] * len(wrong)
