"""Fields of documents, against a recursive walk over the same texts."""

from collections import Counter

import pytest

from docledger.operators.fields import fields_of
from docledger.plans.fields import wire_field_profile
from tests import brute
from tests.compare import assert_same

KINDS = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def walk(value, path=""):
    if path:
        yield path, KINDS.get(type(value), "number")
    for name, inner in value.items() if isinstance(value, dict) else ():
        yield from walk(inner, f"{path}.{name}" if path else name)
    for inner in value if isinstance(value, list) else ():
        yield from walk(inner, f"{path}[]")


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_profile_equals_a_walk(spark, folder, request):
    base = request.getfixturevalue(folder)
    texts = [("intake", brute.load_object(r["body"])) for r in brute.table(base, "intake_requests")]
    texts += [("response", document) for _, _, document in brute.documents(base)]
    vouchers = {r["voucher_id"]: r["body"] for r in brute.table(base, "voucher_docs")}
    texts += [("voucher", brute.load_object(body)) for body in vouchers.values()]
    documents, values = Counter(), Counter()
    for source, document in texts:
        found = Counter((source, *f) for f in walk(document)) if document is not None else {}
        values.update(found)
        documents.update(set(found))
    assert_same(wire_field_profile(spark, base),
                [dict(source=s, path=p, kind=k, documents=documents[s, p, k], values=n) for (s, p, k), n in values.items()])


def test_odd_documents():
    assert fields_of('{"a": [[1, null], {}], "": {"b.c": true}, "d": ' + "9" * 5000 + "}") == Counter({
        ("a", "array"): 1, ("a[]", "array"): 1, ("a[][]", "number"): 1, ("a[][]", "null"): 1, ("a[]", "object"): 1,
        ("", "object"): 1, ("b.c", "boolean"): 1, ("d", "number"): 1})
    for text in ("", "[]", "1", '{"a": NaN}', '{"a": 1} {}', "{'a': 1}", '{"a": 1', "[" * 10**6):
        assert fields_of(text) is None
