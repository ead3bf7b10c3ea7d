"""Which fields JSON documents of unknown shape hold, and of which types."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE = "source string, copies long, path string, kind string, documents long, values long"


def _refuse(constant: str) -> None:
    raise ValueError(constant)  # NaN and the infinities are no JSON


#: Only a number's type counts, so its digits aren't read.
_DECODER = json.JSONDecoder(parse_int=float, parse_float=float, parse_constant=_refuse)


def fields_of(text: str) -> Counter | None:
    """How often each (path, kind) occurs in a text that is one JSON object, else null."""
    try:
        document = _DECODER.decode(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(document, dict):
        return None
    found, open_values = Counter(), [("", document)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            kind = "object"
            before = f"{path}." if path else ""
            open_values += [(before + name, inner) for name, inner in value.items()]
        elif isinstance(value, list):
            kind = "array"
            open_values += [(f"{path}[]", inner) for inner in value]
        else:
            kind = {str: "string", bool: "boolean", float: "number"}.get(type(value), "null")
        if value is not document:
            found[path, kind] += 1
    return found


def profile_fields(documents: DataFrame) -> DataFrame:
    """Count documents and values per ``source``, path and kind of value.

    ``documents`` has ``source``, ``doc`` (text without outer white space) and
    ``copies``, how many identical copies the table holds of a document; together
    they count once. Each text is parsed once and only counts leave its task.
    Texts that aren't one JSON object are skipped.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            holding, values = Counter(), Counter()
            for source, copies, doc in zip(batch["source"], batch["copies"], batch["doc"]):
                for field, n in (fields_of(doc) or {}).items():
                    holding[source, copies, *field] += 1
                    values[source, copies, *field] += n
            yield pd.DataFrame([(source, copies, path.encode(errors="replace").decode(), kind, n, values[source, copies, path, kind])
                                for (source, copies, path, kind), n in holding.items()],
                               columns=["source", "copies", "path", "kind", "documents", "values"])

    counts = documents.where("doc IS NOT NULL").select("source", "copies", "doc").mapInPandas(count, PROFILE)
    counts = counts.groupBy("source", "path", "kind", "copies").agg(
        F.sum("documents").alias("documents"), F.sum("values").alias("values"))
    return counts.groupBy("source", "path", "kind").agg(
        F.sum(F.expr("documents div copies")).alias("documents"), F.sum(F.expr("`values` div copies")).alias("values"))
