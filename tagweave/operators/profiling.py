"""Profile raw ``(dataset, line)`` captures to check their contents before analysis."""

import json
import re
import sys
from collections import Counter
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, sha2, unhex

from tagweave.sources.captures import parse_lines

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]|\\.)*+"?|[][{}])')


def audit_lines(lines: DataFrame) -> DataFrame:
    """Return ``(dataset, kind, n_lines, n_distinct)``, with ``kind`` from ``parse_post_line``.

    Distinct lines are counted by SHA-256 digest, which shuffles a tenth as much data.
    """
    digest = unhex(sha2("line", 256))
    return (
        parse_lines(lines)
        .groupBy("dataset", "kind")
        .agg(count("*").alias("n_lines"), count_distinct(digest).alias("n_distinct"))
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the schema of JSON object lines as ``(path, json_type, n_lines, n_datasets)``.

    Paths have the form ``entities.hashtags[].text``. A field with mixed types gets one row per
    type, whereas Spark's schema inference would widen it to a single type. No built-in function
    traverses arbitrarily nested JSON, so a Python helper does this and returns only counts.
    """
    counts = lines.select("dataset", "line").mapInArrow(
        _count_paths, "dataset string, path string, json_type string, n_lines bigint"
    )
    return counts.groupBy("path", "json_type").agg(
        F.sum("n_lines").alias("n_lines"), count_distinct("dataset").alias("n_datasets")
    )


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)
    for batch in batches:
        lines = zip(batch["dataset"].to_pylist(), batch["line"].to_pylist())
        schema_counts = Counter(
            (dataset, _extract_typed_paths(decoder, line)) for dataset, line in lines
        )
        rows = [
            {
                "dataset": dataset,
                "path": _sanitize_surrogates(path),
                "json_type": json_type,
                "n_lines": n_lines,
            }
            for (dataset, schema), n_lines in schema_counts.items()
            for path, json_type in schema
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _extract_typed_paths(
    decoder: json.JSONDecoder, line: str
) -> frozenset[tuple[str, str]]:
    try:
        root = _decode(decoder, line)
    except ValueError:
        return frozenset()
    fields = list(root.items()) if isinstance(root, dict) else []
    for path, value in fields:
        if isinstance(value, dict):
            fields.extend([(f"{path}.{key}", child) for key, child in value.items()])
        elif isinstance(value, list):
            fields.extend([(f"{path}[]", child) for child in value])
    return frozenset([(path, _JSON_TYPES[type(value)]) for path, value in fields])


def _decode(decoder: json.JSONDecoder, line: str) -> Any:
    try:
        return decoder.decode(line)
    except RecursionError:
        return _decode_iteratively(decoder, line)


def _decode_iteratively(decoder: json.JSONDecoder, line: str) -> Any:
    """Decode arbitrarily nested JSON without recursion.

    Each decoded object or array is replaced in its parent by an ``[INDEX]`` placeholder.
    """
    decoded, stack = [], [[]]

    def resolve_placeholder(value: Any) -> Any:
        return decoded[int(value[0])] if isinstance(value, list) else value

    for token in _STRING_OR_BRACKET.split(line):
        if token in ("{", "["):
            stack.append([])
        stack[-1].append(token)
        if token in ("}", "]") and len(stack) > 1:
            container = decoder.decode("".join(stack.pop()))
            stack[-1].append(f"[{len(decoded)}]")
            if isinstance(container, dict):
                decoded.append(
                    {
                        key: resolve_placeholder(value)
                        for key, value in container.items()
                    }
                )
            else:
                decoded.append([resolve_placeholder(value) for value in container])
    if len(stack) > 1:
        raise ValueError("a bracket is never closed")
    return resolve_placeholder(decoder.decode("".join(stack[0])))


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()
