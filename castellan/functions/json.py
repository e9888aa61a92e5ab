"""JSON well-formedness as the source database judges it.

Spark's ``try_parse_json`` rejects objects that repeat a key and accepts
trailing text after the first value, so it does not match a database
``json_valid``. The check runs as an Arrow-batched pandas UDF over the one
column; a null passes. The UDF is built in a factory so that its code is
shipped by value and Python workers need nothing beyond the standard library
and pandas.
"""


from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType


def _make_json_valid_udf():
    import json
    import re

    import pandas as pd

    def reject_constant(name):
        raise ValueError(name)

    blank = re.compile(r"[ \t\n\r]*")

    def valid_at_any_depth(text):
        """Walk through the value with a stack of open brackets instead of recursion."""
        scalar = json.JSONDecoder(parse_int=str, parse_constant=reject_constant).scan_once
        at, stack, expects = blank.match(text).end(), [], "value"
        while at < len(text) or expects == "value":
            char = text[at : at + 1]
            if char and char in "]}" and expects in ("more", "first") and stack and stack[-1] == char:
                stack.pop()
                at, expects = at + 1, "more"
            elif expects == "more":
                if char != "," or not stack:
                    return False
                at, expects = at + 1, "value" if stack[-1] == "]" else "key"
            elif stack and stack[-1] == "}" and expects in ("first", "key"):
                if char != '"':
                    return False
                at = blank.match(text, scalar(text, at)[1]).end()
                if text[at : at + 1] != ":":
                    return False
                at, expects = at + 1, "value"
            elif char and char in "[{":
                stack.append("]" if char == "[" else "}")
                at, expects = at + 1, "first"
            else:
                at, expects = scalar(text, at)[1], "more"
            at = blank.match(text, at).end()
        return not stack and expects == "more"

    def valid(text):
        if text is None:
            return None
        try:
            json.loads(text, parse_int=str, parse_constant=reject_constant)
        except RecursionError:
            try:
                return valid_at_any_depth(text)
            except (ValueError, StopIteration):
                return False
        except ValueError:
            return False
        return True

    def check(s: pd.Series) -> pd.Series:
        return s.map(valid).astype("boolean")

    return F.pandas_udf(check, BooleanType())


_json_valid_udf = _make_json_valid_udf()


def json_valid(c: "str | Column") -> Column:
    """True for one well-formed JSON value (repeated keys allowed), null for null."""
    col = F.col(c) if isinstance(c, str) else c
    return _json_valid_udf(col)
